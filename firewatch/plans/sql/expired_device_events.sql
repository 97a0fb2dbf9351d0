-- uses: bronze
-- Events of firewalls whose current device record expired before the event's day.
SELECT b.firewall_name, CAST(count(*) AS BIGINT) AS expired_events FROM bronze b
WHERE b."timestamp" IS NOT NULL AND EXISTS (
  SELECT 1 FROM current_devices d WHERE d.firewall_name = b.firewall_name
    AND d.do_not_use_after_date < CAST(b."timestamp" AT TIME ZONE 'UTC' AS DATE))
GROUP BY ALL
