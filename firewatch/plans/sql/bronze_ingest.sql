-- uses: bronze
-- Good landed lines as bronze rows.
SELECT * FROM landed_b
