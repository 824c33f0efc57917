-- with: count_frames_wide
SELECT * FROM count_frames_wide
