-- uses: bronze
-- Enriched rows of the history and of landed events, whose column sensor_build the history lacks.
WITH grown AS (
  SELECT *, NULL::VARCHAR AS sensor_build FROM history_b
  UNION ALL BY NAME
  SELECT l.* EXCLUDE (file_name, line_no, landed_at), strftime(l."timestamp" AT TIME ZONE 'UTC', '%m%d%Y') AS partition_date,
         strftime(l."timestamp" AT TIME ZONE 'UTC', '%H') AS partition_hour, json_extract_string(m.jv, '$.sensor_build') AS sensor_build
  FROM landed l JOIN landing_marked m USING (file_name, line_no)
),
by_user AS (
  SELECT u.user_id, u.name, u.email, u.role, u.department, g.* EXCLUDE (users),
         CAST(try_strptime(g.partition_date, '%m%d%Y') AS DATE) AS parsed_date
  FROM grown g, unnest(g.users) AS t(u)
)
SELECT s.* EXCLUDE (sensor_build), d.firewall_vendor, d.firewall_vendor_version, d.last_updated_date, d.do_not_use_after_date,
       s.sensor_build
FROM by_user s LEFT JOIN current_devices d ON s.firewall_name = d.firewall_name
WHERE s.parsed_date IS NOT NULL AND s.source_port > 0 AND s.source_port <= 9999999999
