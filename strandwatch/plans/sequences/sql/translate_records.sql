-- with: record_tokens, standard_code
SELECT file_id, header_line_no, frame, (pos - 1) // 180 + 1 AS chunk_no,
       string_agg(coalesce(symbol, 'X'), '' ORDER BY pos) AS residues
FROM record_tokens LEFT JOIN standard_code USING (codon)
WHERE codon IS NOT NULL
GROUP BY ALL
