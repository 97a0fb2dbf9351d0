-- uses: frames
-- Five best classes per scored frame.
SELECT * FROM top5
