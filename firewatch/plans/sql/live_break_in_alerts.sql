-- uses: bronze
-- Allowed connections up to ten minutes after a suspicious landed event of their source.
WITH reports AS (
  SELECT DISTINCT source_ip, "timestamp" AS reported_at FROM landed_b
  WHERE threat_description = 'Suspicious Activity Detected'
)
SELECT f.source_ip, r.reported_at, f.flow_id, f.started_at, f.destination_ip, f.destination_port, f.bytes
FROM fw_flows f JOIN reports r ON f.source_ip = r.source_ip
  AND f.started_at > r.reported_at AND f.started_at <= r.reported_at + INTERVAL 10 MINUTE
WHERE f.action = 'ALLOW'
