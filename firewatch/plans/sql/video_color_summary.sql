-- uses: frames
-- Ice-cream frames per video and colour name.
SELECT video_id, color_name, CAST(count(*) AS BIGINT) AS frames, min(frame_idx) AS first_frame_idx, max(frame_idx) AS last_frame_idx
FROM coloured WHERE color_name IS NOT NULL GROUP BY ALL
