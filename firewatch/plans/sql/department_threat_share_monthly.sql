-- uses: bronze
-- Each department's share of the month's suspicious silver rows.
SELECT *, threats / sum(threats) OVER (PARTITION BY month_start_date) AS share FROM (
  SELECT CAST(date_trunc('month', parsed_date) AS DATE) AS month_start_date, department, CAST(count(*) AS BIGINT) AS threats
  FROM silver WHERE threat_description = 'Suspicious Activity Detected' GROUP BY ALL)
