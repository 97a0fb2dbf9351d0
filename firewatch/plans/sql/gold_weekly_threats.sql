-- uses: bronze
-- Hourly gold rolled up to Monday weeks per location.
SELECT CAST(date_trunc('week', strptime(partition_date, '%m%d%Y')) AS DATE) AS week_start_date, location,
       CAST(count(*) AS BIGINT) AS threat_description_count, CAST(sum(threat_description) AS BIGINT) AS threat_event_count
FROM hourly GROUP BY ALL
