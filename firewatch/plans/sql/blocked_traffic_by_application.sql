-- uses: bronze
-- Events, blocked events and bytes per application.
SELECT application, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE action = 'BLOCK') AS BIGINT) AS blocked,
       CAST(sum(bytes) AS BIGINT) AS bytes_total, CAST(coalesce(sum(bytes) FILTER (WHERE action = 'BLOCK'), 0) AS BIGINT) AS blocked_bytes
FROM bronze GROUP BY ALL
