-- uses: bronze
-- Events per UTC day, location and threat level.
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date, location, threat_level, CAST(count(*) AS BIGINT) AS events
FROM bronze WHERE "timestamp" IS NOT NULL GROUP BY ALL
