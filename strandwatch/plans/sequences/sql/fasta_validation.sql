-- with: record_lines
WITH marked AS (
    SELECT *, regexp_full_match(line, '[ \t]*') AS blank, NOT is_header AND NOT blank AS is_sequence,
           CASE WHEN is_header THEN regexp_extract(line, '^>([^ \t]*)', 1) END AS name
    FROM record_lines
), judged AS (
    SELECT file_id, line_no, [
        CASE WHEN name = '' THEN 'no_name' END,
        CASE WHEN name <> '' AND line_no > min(line_no) OVER (PARTITION BY file_id, name)
             THEN 'repeated_name' END,
        CASE WHEN is_header AND NOT bool_or(is_sequence) OVER (PARTITION BY file_id, header_line_no)
             THEN 'empty_record' END,
        CASE WHEN blank THEN 'blank' END,
        CASE WHEN is_sequence AND header_line_no IS NULL THEN 'no_header' END,
        CASE WHEN is_sequence AND regexp_matches(line, '[ \t]') THEN 'white_space' END,
        CASE WHEN is_sequence AND regexp_matches(line, '[^ \tACGTUNRYKMSWBDHVacgtunrykmswbdhv]')
             THEN 'bad_character' END
    ] AS defects
    FROM marked
)
SELECT * FROM (SELECT file_id, line_no, unnest(defects) AS defect FROM judged) WHERE defect IS NOT NULL
