-- uses: bronze
-- Activity sessions per source: a gap of ten minutes or more starts a new one.
WITH ordered AS (
  SELECT source_ip, "timestamp" AT TIME ZONE 'UTC' AS ts, bytes,
         lag("timestamp" AT TIME ZONE 'UTC') OVER (PARTITION BY source_ip ORDER BY "timestamp") AS prev
  FROM bronze WHERE "timestamp" IS NOT NULL AND source_ip IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY source_ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
  FROM ordered
)
SELECT source_ip, min(ts) AS session_start, max(ts) + INTERVAL 10 MINUTE AS session_end, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(bytes) AS BIGINT) AS bytes_total
FROM numbered GROUP BY source_ip, session
