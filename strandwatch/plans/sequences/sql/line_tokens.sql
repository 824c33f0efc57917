-- The token that starts at every position of every line, headers included.
SELECT file_id, line_no, starts_with(line, '>') AS in_header, pos,
       ((pos - 1) % 3 + 1)::INT AS frame, substr(line, pos, 3) AS codon
FROM (SELECT *, unnest(generate_series(1, length(line))) AS pos FROM fasta_lines)
