-- uses: bronze
-- Good lines per UTC landing day, lines landed over an hour late, and the greatest lateness.
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us("timestamp") > 3600000000) AS BIGINT) AS late_lines,
       CAST(max(floor((epoch_us(landed_at) - epoch_us("timestamp")) / 1000000)) AS BIGINT) AS max_lateness_seconds
FROM landed GROUP BY ALL
