-- uses: bronze
-- Distinct good landed events.
SELECT DISTINCT * EXCLUDE (partition_date, partition_hour) FROM landed_b
