-- with: split_reading_frames, standard_code
WITH seen AS (
    SELECT coalesce(organism, 'unknown') AS organism, codon,
           count(*) FILTER (frame = 1) AS rf1, count(*) FILTER (frame = 2) AS rf2,
           count(*) FILTER (frame = 3) AS rf3, count(*) AS n
    FROM split_reading_frames JOIN standard_code USING (codon) LEFT JOIN fasta_files USING (file_id)
    GROUP BY ALL
)
SELECT organism, codon, amino_acid, coalesce(rf1, 0) AS rf1, coalesce(rf2, 0) AS rf2, coalesce(rf3, 0) AS rf3,
       1000 * coalesce(n, 0) / sum(n) OVER (PARTITION BY organism) AS per_thousand,
       coalesce(n, 0) / nullif(avg(coalesce(n, 0)) OVER (PARTITION BY organism, amino_acid), 0)
           AS relative_usage
FROM (SELECT DISTINCT organism FROM seen) CROSS JOIN standard_code LEFT JOIN seen USING (organism, codon)
