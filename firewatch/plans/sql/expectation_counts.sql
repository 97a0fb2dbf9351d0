-- uses: bronze
-- Rows failing each streaming expectation before rows are dropped.
SELECT 'valid_partition_date' AS rule, CAST(count(*) FILTER (WHERE NOT date_ok) AS BIGINT) AS failed_rows FROM stream_flat
UNION ALL
SELECT 'valid_source_port', CAST(count(*) FILTER (WHERE NOT port_ok) AS BIGINT) FROM stream_flat
