-- uses: frames
-- Person and ice-cream flags per scored frame.
SELECT * FROM flags
