-- uses: frames
-- Sampled, scored and flagged frames per video.
SELECT p.video_id, p.frames, p.step,
       CAST(coalesce(d.sampled, 0) AS BIGINT) AS sampled, CAST(coalesce(d.scored, 0) AS BIGINT) AS scored,
       CAST(coalesce(d.person_frames, 0) AS BIGINT) AS person_frames, CAST(coalesce(d.ice_cream_frames, 0) AS BIGINT) AS ice_cream_frames,
       CASE WHEN coalesce(d.scored, 0) > 0 THEN d.ice_cream_frames / d.scored END AS ice_cream_share
FROM plan p LEFT JOIN (
  SELECT video_id, count(*) AS sampled, count(ice_cream_detected) AS scored,
         count(*) FILTER (WHERE person_detected) AS person_frames, count(*) FILTER (WHERE ice_cream_detected) AS ice_cream_frames
  FROM detections GROUP BY video_id) d USING (video_id)
