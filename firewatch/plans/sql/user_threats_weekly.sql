-- uses: bronze
-- Suspicious silver rows per user and Monday week.
SELECT user_id, CAST(date_trunc('week', parsed_date) AS DATE) AS week_start_date, CAST(count(*) AS BIGINT) AS threats
FROM silver WHERE threat_description = 'Suspicious Activity Detected' GROUP BY ALL
