-- uses: bronze
-- Attribute combinations that match at least 5% of all threats.
WITH marked AS (
  SELECT *, coalesce(threat_description = 'Suspicious Activity Detected', false) AS threat FROM bronze
),
cubed AS (
  SELECT protocol, action, direction, application, destination_port, policy_name, firewall_name, location,
         count(*) AS events, count(*) FILTER (threat) AS threats,
         GROUPING(protocol, action, direction, application, destination_port, policy_name, firewall_name, location) AS left_out
  FROM marked
  GROUP BY CUBE (protocol, action, direction, application, destination_port, policy_name, firewall_name, location)
)
SELECT * EXCLUDE (left_out), threats / events AS threat_rate,
       (threats / events) / (SELECT count(*) FILTER (threat) / count(*) FROM marked) AS lift
FROM cubed
WHERE left_out < 255 AND threats > 0 AND threats * 20 >= (SELECT count(*) FILTER (threat) FROM marked)
  AND bit_count(left_out) = (protocol IS NULL)::INT + (action IS NULL)::INT + (direction IS NULL)::INT + (application IS NULL)::INT
    + (destination_port IS NULL)::INT + (policy_name IS NULL)::INT + (firewall_name IS NULL)::INT + (location IS NULL)::INT
