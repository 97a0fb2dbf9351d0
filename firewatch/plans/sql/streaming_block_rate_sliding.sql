-- uses: bronze
-- Events and blocked share per firewall in one-hour windows starting every 15 minutes.
WITH w AS (
  SELECT firewall_name, action,
         time_bucket(INTERVAL 15 MINUTE, "timestamp" AT TIME ZONE 'UTC') - k * INTERVAL 15 MINUTE AS window_start
  FROM bronze, (SELECT unnest(range(4)) AS k)
  WHERE "timestamp" IS NOT NULL AND firewall_name IS NOT NULL
)
SELECT firewall_name, window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE action = 'BLOCK') AS BIGINT) AS blocked,
       count(*) FILTER (WHERE action = 'BLOCK') / count(*) AS block_rate
FROM w GROUP BY firewall_name, window_start
