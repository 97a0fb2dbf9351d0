-- uses: bronze
-- Ten sources with the most suspicious events per location.
SELECT location, CAST(rank AS INTEGER) AS rank, source_ip, threats FROM (
  SELECT location, source_ip, CAST(count(*) AS BIGINT) AS threats,
         row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, source_ip ASC) AS rank
  FROM bronze WHERE threat_description = 'Suspicious Activity Detected' AND location IS NOT NULL AND source_ip IS NOT NULL
  GROUP BY location, source_ip) WHERE rank <= 10
