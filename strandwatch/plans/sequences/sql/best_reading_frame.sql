-- with: record_tokens
WITH stretches AS (
    SELECT file_id, header_line_no, frame, min(pos) AS start_pos, count(*) AS n_codons
    FROM (
        SELECT *, pos - 3 * row_number() OVER (PARTITION BY file_id, header_line_no, frame ORDER BY pos) AS run
        FROM record_tokens WHERE regexp_full_match(codon, '[ACGT]{3}') AND codon NOT IN ('TAA', 'TAG', 'TGA')
    )
    GROUP BY file_id, header_line_no, frame, run
), stops AS (
    SELECT file_id, header_line_no, frame, count(*) FILTER (codon IN ('TAA', 'TAG', 'TGA')) AS n_stops
    FROM record_tokens GROUP BY ALL
)
SELECT * FROM stretches JOIN stops USING (file_id, header_line_no, frame)
QUALIFY row_number() OVER (PARTITION BY file_id, header_line_no ORDER BY n_codons DESC, frame, start_pos) = 1
