-- uses: frames
-- Runs of similar frames, with the flagged sampled frames in them.
WITH used AS (
  SELECT video_id, frame_idx, any_value(height) AS height, any_value(width) AS width, any_value(pixels) AS pixels
  FROM video_frames WHERE pixels IS NOT NULL AND len(pixels) = height * width * 3 AND len(pixels) > 0 GROUP BY ALL
),
neighbours AS (
  SELECT *, lag(pixels) OVER w AS pixels_before, lag(height) OVER w AS height_before, lag(width) OVER w AS width_before
  FROM used WINDOW w AS (PARTITION BY video_id ORDER BY frame_idx)
),
marked AS (
  SELECT video_id, frame_idx, CASE WHEN pixels_before IS NULL OR height != height_before OR width != width_before THEN 1
    WHEN list_sum(list_transform(list_zip(pixels, pixels_before), lambda p: abs(p[1] - p[2]))) > 45 * len(pixels) THEN 1
    ELSE 0 END AS starts
  FROM neighbours
),
scenes AS (
  SELECT video_id, CAST(scene_no AS INTEGER) AS scene_no, min(frame_idx) AS first_frame_idx, max(frame_idx) AS last_frame_idx,
         count(*) AS frames
  FROM (SELECT *, sum(starts) OVER (PARTITION BY video_id ORDER BY frame_idx) AS scene_no FROM marked) GROUP BY ALL
)
SELECT s.*, count(*) FILTER (d.person_detected) AS person_frames, count(*) FILTER (d.ice_cream_detected) AS ice_cream_frames
FROM scenes s LEFT JOIN detections d ON s.video_id = d.video_id AND d.frame_idx BETWEEN s.first_frame_idx AND s.last_frame_idx
GROUP BY ALL
