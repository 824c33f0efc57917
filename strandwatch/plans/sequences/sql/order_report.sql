-- with: count_frames_wide
SELECT *, (row_number() OVER (ORDER BY amino_acid))::INT AS line_position FROM count_frames_wide
