-- uses: bronze
-- Described events per location and hour over the streamed enriched rows.
SELECT * FROM stream_gold
