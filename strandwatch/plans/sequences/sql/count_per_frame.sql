-- with: split_reading_frames, standard_code
SELECT frame, amino_acid, count(amino_acid) AS n
FROM split_reading_frames LEFT JOIN standard_code USING (codon)
GROUP BY frame, amino_acid
