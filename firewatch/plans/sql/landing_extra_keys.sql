-- uses: bronze
-- Keys of landed JSON objects outside the fixed event schema.
WITH objects AS (
  SELECT file_name, landed_at, jv FROM landing_marked
  WHERE json_type(jv) = 'OBJECT' AND starts_with(trim(value), '{') AND ends_with(trim(value), '}')
), keys AS (
  SELECT file_name, landed_at, list_distinct(list_concat(
           json_keys(jv),
           coalesce(flatten(list_transform(
             CASE WHEN json_type(jv, '$.users') = 'ARRAY' THEN json_extract(jv, '$.users[*]') ELSE [] END,
             lambda u: CASE WHEN json_type(u) = 'OBJECT' THEN list_transform(json_keys(u), lambda k: 'users.' || k) ELSE [] END)), []))) AS ks
  FROM objects
)
SELECT key_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_name) AS BIGINT) AS files, min(landed_at) AS first_landed
FROM (SELECT file_name, landed_at, unnest(ks) AS key_name FROM keys)
WHERE key_name NOT IN ('timestamp', 'source_ip', 'destination_ip', 'source_port', 'destination_port', 'protocol', 'action',
  'bytes', 'packets', 'duration', 'rule_name', 'rule_id', 'policy_name', 'firewall_name', 'direction', 'application',
  'user', 'location', 'threat_level', 'threat_description', 'users',
  'users.user_id', 'users.name', 'users.email', 'users.role', 'users.department')
GROUP BY key_name
