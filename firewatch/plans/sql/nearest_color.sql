-- uses: frames
-- Dominant colour named by the nearest palette entry.
SELECT * FROM named
