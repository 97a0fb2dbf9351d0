-- uses: bronze
-- Firewall hours at least three sample deviations above the firewall's mean.
SELECT firewall_name, hour_start, events, mean_events, stddev_events, (events - mean_events) / stddev_events AS z FROM (
  SELECT *, avg(events) OVER (PARTITION BY firewall_name) AS mean_events, stddev_samp(events) OVER (PARTITION BY firewall_name) AS stddev_events
  FROM (SELECT firewall_name, CAST(date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour_start, CAST(count(*) AS BIGINT) AS events
        FROM bronze WHERE "timestamp" IS NOT NULL AND firewall_name IS NOT NULL GROUP BY ALL))
WHERE stddev_events > 0 AND (events - mean_events) / stddev_events >= 3
