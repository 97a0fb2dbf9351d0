-- Frames with each pixel's first and third value swapped; invalid frames get NULL pixels.
SELECT DISTINCT video_id, frame_idx, height, width,
  CASE WHEN pixels IS NOT NULL AND len(pixels) = height * width * 3
       THEN list_transform(range(1, len(pixels) + 1), lambda i: pixels[i + 2 - 2 * ((i - 1) % 3)]) END AS pixels
FROM video_frames
