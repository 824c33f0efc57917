-- with: split_reading_frames, standard_code
WITH matches AS (SELECT * FROM split_reading_frames JOIN standard_code USING (codon)),
cells AS (
    SELECT file_id, amino_acid, frame, total, coalesce(n, 0) AS observed,
           name_total::DOUBLE * frame_total / total AS expected
    FROM (SELECT file_id, amino_acid, count(*) AS name_total FROM matches GROUP BY ALL)
    JOIN (SELECT file_id, frame, count(*) AS frame_total FROM matches GROUP BY ALL) USING (file_id)
    JOIN (SELECT file_id, count(*) AS total FROM matches GROUP BY ALL) USING (file_id)
    LEFT JOIN (SELECT file_id, amino_acid, frame, count(*) AS n FROM matches GROUP BY ALL)
        USING (file_id, amino_acid, frame)
)
SELECT file_id, total AS n_codons,
       ((count(DISTINCT amino_acid) - 1) * (count(DISTINCT frame) - 1))::INT AS degrees,
       CASE WHEN degrees > 0 THEN sum(pow(observed - expected, 2) / expected) END AS chi_square
FROM cells
GROUP BY file_id, total
