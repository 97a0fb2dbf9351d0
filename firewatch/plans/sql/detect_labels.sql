-- uses: frames
-- Flags per sampled frame.
SELECT * FROM detections
