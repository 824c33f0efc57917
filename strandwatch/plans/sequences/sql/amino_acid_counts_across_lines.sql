-- with: record_tokens, standard_code
SELECT amino_acid, count(*) FILTER (frame = 1) AS rf1, count(*) FILTER (frame = 2) AS rf2,
       count(*) FILTER (frame = 3) AS rf3
FROM record_tokens JOIN standard_code USING (codon)
GROUP BY amino_acid
