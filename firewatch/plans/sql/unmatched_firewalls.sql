-- uses: bronze
-- Firewall names in events with no device row.
SELECT firewall_name, CAST(count(*) AS BIGINT) AS events, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM bronze WHERE firewall_name IS NOT NULL AND firewall_name NOT IN (SELECT firewall_name FROM fw_devices WHERE firewall_name IS NOT NULL)
GROUP BY ALL
