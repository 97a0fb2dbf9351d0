-- uses: bronze
-- History with hour 23's partition date blanked.
SELECT * REPLACE (CASE WHEN partition_hour = '23' THEN ' ' ELSE partition_date END AS partition_date) FROM history_b
