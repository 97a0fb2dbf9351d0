-- uses: bronze
-- Silver rows with every current device row of their firewall.
SELECT * FROM enriched
