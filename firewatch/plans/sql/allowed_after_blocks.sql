-- uses: bronze
-- Allowed events whose source was blocked at least three times in the hour before.
WITH attempts AS (
  SELECT DISTINCT * EXCLUDE (partition_date, partition_hour) FROM bronze
  WHERE source_ip IS NOT NULL AND "timestamp" IS NOT NULL
),
allowed AS (SELECT *, row_number() OVER () AS attempt FROM attempts WHERE action = 'ALLOW')
SELECT any_value(a."timestamp") AS "timestamp", any_value(a.source_ip) AS source_ip,
       any_value(a.destination_ip) AS destination_ip, any_value(a.destination_port) AS destination_port,
       any_value(a.application) AS application, any_value(a."user") AS "user",
       any_value(a.firewall_name) AS firewall_name, any_value(a.location) AS location,
       count(*) AS blocked_before, min(b."timestamp") AS first_blocked
FROM allowed a JOIN attempts b ON a.source_ip = b.source_ip AND b.action = 'BLOCK'
  AND b."timestamp" < a."timestamp" AND b."timestamp" >= a."timestamp" - INTERVAL 1 HOUR
GROUP BY a.attempt HAVING count(*) >= 3
