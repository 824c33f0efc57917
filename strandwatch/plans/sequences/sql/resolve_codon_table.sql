-- with: resolved_codons, split_reading_frames
SELECT code_file, codon, amino_acid, symbol, line_no, coalesce(n, 0) AS n_tokens
FROM resolved_codons
LEFT JOIN (SELECT codon, count(*) AS n FROM split_reading_frames GROUP BY codon) USING (codon)
WHERE NOT compat
