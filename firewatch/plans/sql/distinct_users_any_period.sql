-- uses: bronze
-- Exact distinct users per location and hour, day, Monday week and month.
WITH periods AS (SELECT unnest(['hour', 'day', 'week', 'month']) AS period)
SELECT s.location, p.period, date_trunc(p.period, s."timestamp") AS period_start, count(DISTINCT s.user_id) AS users
FROM silver s CROSS JOIN periods p GROUP BY ALL
