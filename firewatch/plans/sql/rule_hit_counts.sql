-- uses: bronze
-- Hits and last hit per policy, rule and action.
SELECT policy_name, rule_id, action, CAST(count(*) AS BIGINT) AS hits, max("timestamp") AS last_hit FROM bronze GROUP BY ALL
