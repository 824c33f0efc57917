-- with: record_tokens, standard_code
-- Each record's three proteins, whole.
SELECT file_id, header_line_no, frame, string_agg(coalesce(symbol, 'X'), '' ORDER BY pos) AS protein
FROM record_tokens LEFT JOIN standard_code USING (codon)
WHERE codon IS NOT NULL
GROUP BY ALL
