-- with: split_reading_frames, standard_code
SELECT amino_acid, frame, count(*) FILTER (t.codon = c.codon) AS n_upper,
       count(*) FILTER (t.codon = lower(c.codon)) AS n_lower,
       count(*) - n_upper - n_lower AS n_mixed, (count(*) - n_upper) / count(*) AS masked_share
FROM split_reading_frames t JOIN standard_code c ON translate(t.codon, 'acgt', 'ACGT') = c.codon
GROUP BY amino_acid, frame
