-- uses: bronze
-- Daily suspicious events per location and their trailing seven-day total.
SELECT location, event_date, threats,
       CAST(sum(threats) OVER (PARTITION BY location ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS threats_7d
FROM (SELECT location, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS threats
      FROM bronze WHERE threat_description = 'Suspicious Activity Detected' AND "timestamp" IS NOT NULL GROUP BY ALL)
