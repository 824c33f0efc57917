-- with: record_tokens
SELECT file_id, header_line_no, start_pos, max(pos) AS end_pos,
       count(*) FILTER (is_stop AND frame = 1) AS stops_rf1,
       count(*) FILTER (is_stop AND frame = 2) AS stops_rf2,
       count(*) FILTER (is_stop AND frame = 3) AS stops_rf3,
       count(*) FILTER (contains('GCgc', base)) / nullif(count(*) FILTER (contains('ACGTacgt', base)), 0)
           AS gc_share
FROM (
    SELECT *, codon IN ('TAA', 'TAG', 'TGA') AS is_stop,
           (pos - 1) // 500 * 500 + unnest([1, -499]) AS start_pos
    FROM record_tokens
)
WHERE start_pos > 0
GROUP BY file_id, header_line_no, start_pos
