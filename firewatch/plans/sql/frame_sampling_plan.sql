-- Frame count, five-percent target and step per video.
SELECT video_id, frames, target, frames // target AS step FROM (
  SELECT video_id, frames, greatest(1, CAST(floor(frames * 5 / 100) AS BIGINT)) AS target FROM (
    SELECT video_id, CAST(count(DISTINCT frame_idx) AS BIGINT) AS frames FROM video_frames GROUP BY video_id))
