-- uses: bronze
-- Ten sources per UTC day with the most distinct destinations.
SELECT event_date, CAST(rank AS INTEGER) AS rank, source_ip, destinations FROM (
  SELECT event_date, source_ip, destinations,
         row_number() OVER (PARTITION BY event_date ORDER BY destinations DESC, source_ip ASC) AS rank
  FROM (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date, source_ip, CAST(count(DISTINCT destination_ip) AS BIGINT) AS destinations
        FROM bronze WHERE "timestamp" IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
