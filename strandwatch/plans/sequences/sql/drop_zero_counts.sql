-- with: count_per_frame
SELECT * FROM count_per_frame WHERE n <> 0
