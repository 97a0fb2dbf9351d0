-- uses: bronze
-- The event history with newly landed events, which bring the column sensor_build.
SELECT * EXCLUDE (partition_date, partition_hour), NULL::VARCHAR AS sensor_build FROM history_b
UNION ALL BY NAME
SELECT l.* EXCLUDE (file_name, line_no, landed_at), json_extract_string(m.jv, '$.sensor_build') AS sensor_build
FROM landed l JOIN landing_marked m USING (file_name, line_no)
