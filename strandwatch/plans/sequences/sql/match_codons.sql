-- with: split_reading_frames, standard_code
SELECT frame, codon, amino_acid, (amino_acid IS NOT NULL)::INT AS matched, count(*) AS n
FROM split_reading_frames LEFT JOIN standard_code USING (codon)
GROUP BY ALL
