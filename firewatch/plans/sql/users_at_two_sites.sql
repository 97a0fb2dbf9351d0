-- uses: bronze
-- Users with silver rows at two sites within ten minutes.
WITH visits AS (
  SELECT user_id, parsed_date, "timestamp", lower(trim(location)) AS site
  FROM silver WHERE user_id IS NOT NULL AND trim(location) <> ''
)
SELECT user_id, parsed_date AS event_date, count(*) AS conflicting_events, count(DISTINCT site) AS sites,
       min("timestamp") AS first_conflict, max("timestamp") AS last_conflict
FROM visits v
WHERE EXISTS (SELECT 1 FROM visits o WHERE o.user_id = v.user_id AND o.site <> v.site
  AND o."timestamp" BETWEEN v."timestamp" - INTERVAL 10 MINUTE AND v."timestamp" + INTERVAL 10 MINUTE)
GROUP BY user_id, parsed_date
