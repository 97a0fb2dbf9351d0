-- uses: bronze
-- Streamed silver rows with current device vendor and version.
SELECT * FROM stream_enriched
