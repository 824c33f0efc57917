-- with: open_reading_frames, standard_code
-- The codons of every forward open reading frame, without its stop.
SELECT file_id, header_line_no, start_pos, pos, codon, amino_acid
FROM (
    SELECT file_id, header_line_no, start_pos, unnest(generate_series(start_pos, end_pos - 3, 3)) AS pos
    FROM open_reading_frames WHERE strand = '+'
)
JOIN record_tokens USING (file_id, header_line_no, pos)
JOIN standard_code USING (codon)
