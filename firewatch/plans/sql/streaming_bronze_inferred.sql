-- uses: bronze
-- Landed JSON objects with inferred types, event time and partitions.
SELECT * FROM stream_bronze
