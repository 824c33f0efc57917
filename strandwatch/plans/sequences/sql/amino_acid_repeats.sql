-- with: record_tokens, standard_code
SELECT file_id, header_line_no, min(pos) AS start_pos, frame, amino_acid, count(*) AS n_codons,
       count(DISTINCT codon)::INT AS n_distinct_codons
FROM (
    SELECT *, pos - 3 * row_number() OVER (PARTITION BY file_id, header_line_no, frame, amino_acid ORDER BY pos)
              AS run
    FROM record_tokens JOIN standard_code USING (codon) WHERE amino_acid <> 'Stop codons'
)
GROUP BY file_id, header_line_no, frame, amino_acid, run
HAVING count(*) >= 10
