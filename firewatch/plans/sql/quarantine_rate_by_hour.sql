-- uses: bronze
-- Valid and quarantined rows per date and hour partition.
SELECT partition_date, partition_hour, CAST(count(*) FILTER (WHERE date_ok AND port_ok) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT (date_ok AND port_ok)) AS BIGINT) AS quarantined,
       count(*) FILTER (WHERE NOT (date_ok AND port_ok)) / count(*) AS quarantine_rate
FROM flat_checked GROUP BY ALL
