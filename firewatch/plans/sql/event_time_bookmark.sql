-- uses: bronze
-- The greatest event time of all bronze rows.
SELECT max("timestamp") AS max_date FROM bronze
