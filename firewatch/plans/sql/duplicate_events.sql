-- uses: bronze
-- Events occurring more than once.
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM (SELECT * EXCLUDE (partition_date, partition_hour) FROM bronze) GROUP BY ALL HAVING count(*) > 1
