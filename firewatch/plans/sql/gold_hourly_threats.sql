-- uses: bronze
-- Suspicious enriched rows per location, date and hour.
SELECT location, partition_date, partition_hour, CAST(threat_description AS BIGINT) AS threat_description FROM hourly
