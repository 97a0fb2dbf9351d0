-- uses: bronze
-- Earliest connection that puts each host in danger; chains of connections by recursion.
WITH reports AS (
  SELECT source_ip AS ip, min("timestamp") AS reported_at FROM landed_b
  WHERE threat_description = 'Suspicious Activity Detected' AND source_ip IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
),
hits AS (
  WITH RECURSIVE dangerous AS (
    SELECT f.flow_id, f.started_at, f.source_ip, f.destination_ip FROM fw_flows f
    JOIN reports r ON f.source_ip = r.ip AND f.started_at > r.reported_at
    WHERE f.action = 'ALLOW' AND f.destination_ip IS NOT NULL
    UNION
    SELECT f.flow_id, f.started_at, f.source_ip, f.destination_ip FROM fw_flows f
    JOIN dangerous d ON f.source_ip = d.destination_ip AND f.started_at > d.started_at
    WHERE f.action = 'ALLOW' AND f.destination_ip IS NOT NULL
  )
  SELECT destination_ip AS ip, started_at AS reached_at, flow_id, source_ip AS from_ip FROM dangerous
  QUALIFY row_number() OVER (PARTITION BY destination_ip ORDER BY started_at, flow_id) = 1
)
SELECT h.* FROM hits h LEFT JOIN reports r ON h.ip = r.ip WHERE r.ip IS NULL OR h.reached_at < r.reported_at
