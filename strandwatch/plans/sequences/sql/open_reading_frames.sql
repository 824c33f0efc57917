-- with: record_tokens
WITH strands AS (
    SELECT file_id, header_line_no, n_bases, '+' AS strand, pos, codon FROM record_tokens
    UNION ALL
    SELECT file_id, header_line_no, n_bases, '-', n_bases - pos - 1, translate(reverse(codon), 'ACGT', 'TGCA')
    FROM record_tokens
), ended AS (
    SELECT *, min(CASE WHEN codon IN ('TAA', 'TAG', 'TGA') THEN pos END) OVER onward AS stop_pos,
           min(CASE WHEN NOT regexp_full_match(codon, '[ACGT]{3}') THEN pos END) OVER onward AS break_pos
    FROM strands WHERE codon IS NOT NULL
    WINDOW onward AS (PARTITION BY file_id, header_line_no, strand, pos % 3 ORDER BY pos DESC)
), orfs AS (
    SELECT file_id, header_line_no, n_bases, strand, stop_pos + 2 AS last_pos, min(pos) AS first_pos
    FROM ended WHERE codon = 'ATG' AND stop_pos < coalesce(break_pos, n_bases)
    GROUP BY ALL
)
SELECT file_id, header_line_no, strand,
       if(strand = '+', first_pos, n_bases - last_pos + 1) AS start_pos,
       if(strand = '+', last_pos, n_bases - first_pos + 1) AS end_pos,
       ((first_pos - 1) % 3 + 1)::INT AS frame, (last_pos - first_pos + 1) // 3 AS n_codons
FROM orfs
WHERE last_pos - first_pos + 1 >= 300
