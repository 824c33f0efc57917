-- with: record_lines
SELECT file_id, header_line_no, any_value(line) FILTER (is_header) AS header, count(*) - 1 AS n_lines,
       regexp_replace(coalesce(string_agg(line, '' ORDER BY line_no) FILTER (NOT is_header), ''), '[ \t]', '', 'g')
           AS bases
FROM record_lines
WHERE header_line_no IS NOT NULL
GROUP BY file_id, header_line_no
