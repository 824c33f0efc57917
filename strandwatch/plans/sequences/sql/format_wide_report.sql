-- with: count_frames_wide
SELECT *, concat_ws(chr(9), amino_acid || repeat(' ', greatest(8 - strlen(amino_acid), 0)), rf1, rf2, rf3)
          AS report_line
FROM count_frames_wide
