-- Floored mean R, G, B of every valid frame (pixels stored B, G, R).
SELECT DISTINCT video_id, frame_idx,
       CAST(list_sum(list_filter(pixels, lambda x, i: i % 3 = 0)) // (height * width) AS INTEGER) AS r,
       CAST(list_sum(list_filter(pixels, lambda x, i: i % 3 = 2)) // (height * width) AS INTEGER) AS g,
       CAST(list_sum(list_filter(pixels, lambda x, i: i % 3 = 1)) // (height * width) AS INTEGER) AS b
FROM video_frames
WHERE pixels IS NOT NULL AND len(pixels) = height * width * 3 AND height * width > 0
