-- uses: bronze
-- Outer-flattened streamed rows passing both expectations.
SELECT * FROM stream_silver
