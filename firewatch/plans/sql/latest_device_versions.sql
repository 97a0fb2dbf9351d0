-- uses: bronze
-- Each firewall's rows at its newest update date, ties kept.
SELECT firewall_name, firewall_vendor, firewall_vendor_version, last_updated_date, do_not_use_after_date FROM current_devices
