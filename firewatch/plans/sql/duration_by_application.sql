-- uses: bronze
-- Parsed <n>s durations per application.
SELECT application, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE regexp_matches(duration, '^[0-9]+s$')) AS BIGINT) AS parsed,
       avg(TRY_CAST(regexp_extract(duration, '^([0-9]+)s$', 1) AS DOUBLE)) FILTER (WHERE regexp_matches(duration, '^[0-9]+s$')) AS avg_seconds
FROM bronze GROUP BY ALL
