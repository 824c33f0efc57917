-- with: split_reading_frames, standard_code
SELECT frame, codon, amino_acid, count(*) AS n
FROM split_reading_frames JOIN standard_code USING (codon)
GROUP BY ALL
