-- Every line with the line number of the header that it belongs to.
SELECT *, starts_with(line, '>') AS is_header,
       max(CASE WHEN starts_with(line, '>') THEN line_no END) OVER (PARTITION BY file_id ORDER BY line_no)
           AS header_line_no
FROM fasta_lines
