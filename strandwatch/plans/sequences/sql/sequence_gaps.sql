-- with: record_tokens
SELECT file_id, header_line_no, min(pos) AS start_pos, max(pos) AS end_pos, count(*) AS n_bases,
       bool_or(pos IN (1, last_pos)) AS at_edge
FROM (
    SELECT file_id, header_line_no, pos, n_bases AS last_pos,
           pos - row_number() OVER (PARTITION BY file_id, header_line_no ORDER BY pos) AS run
    FROM record_tokens WHERE base IN ('N', 'n')
)
GROUP BY file_id, header_line_no, run
HAVING count(*) >= 10
