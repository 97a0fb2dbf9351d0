-- uses: frames
-- Flags and colour name per sampled frame.
SELECT * FROM coloured
