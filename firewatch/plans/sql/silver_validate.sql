-- uses: bronze
-- Flattened user rows passing both rules.
SELECT * FROM silver
