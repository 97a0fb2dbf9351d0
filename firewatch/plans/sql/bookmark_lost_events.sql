-- uses: bronze
-- Landed rows not later than the greatest history event time.
SELECT partition_date, CAST(count(*) AS BIGINT) AS lost_rows, min("timestamp") AS earliest, max("timestamp") AS latest
FROM landed_b WHERE "timestamp" IS NULL OR "timestamp" <= (SELECT max("timestamp") FROM fw_events)
GROUP BY ALL
