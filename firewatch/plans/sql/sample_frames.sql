-- uses: frames
-- Every step-th frame of each video, one row per key.
SELECT DISTINCT f.* FROM video_frames f JOIN sampled_keys k USING (video_id, frame_idx)
