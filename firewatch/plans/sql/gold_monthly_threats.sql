-- uses: bronze
-- Hourly gold rolled up to calendar months per location.
SELECT CAST(date_trunc('month', strptime(partition_date, '%m%d%Y')) AS DATE) AS month_start_date, location,
       CAST(count(*) AS BIGINT) AS threat_description_count, CAST(sum(threat_description) AS BIGINT) AS threat_event_count
FROM hourly GROUP BY ALL
