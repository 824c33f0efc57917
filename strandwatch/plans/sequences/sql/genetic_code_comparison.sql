-- with: split_reading_frames, standard_code
WITH readings AS (
    SELECT code_file, n, d.amino_acid AS own, s.amino_acid AS standard
    FROM (SELECT codon, count(*) AS n FROM split_reading_frames WHERE length(codon) = 3 GROUP BY codon)
    CROSS JOIN (
        SELECT code_file FROM codon_table_lines EXCEPT SELECT code_file FROM code_fields WHERE len(fields) < 3
    )
    LEFT JOIN codon_dictionaries d USING (code_file, codon)
    LEFT JOIN standard_code s USING (codon)
)
SELECT code_file, amino_acid,
       coalesce(sum(n) FILTER (own = amino_acid), 0)::BIGINT AS n,
       coalesce(sum(n) FILTER (standard = amino_acid), 0)::BIGINT AS standard_n,
       coalesce(sum(n) FILTER (standard IS DISTINCT FROM amino_acid), 0)::BIGINT AS n_gained,
       coalesce(sum(n) FILTER (own IS DISTINCT FROM amino_acid), 0)::BIGINT AS n_lost
FROM (SELECT *, unnest(list_distinct([own, standard])) AS amino_acid FROM readings)
WHERE amino_acid IS NOT NULL
GROUP BY code_file, amino_acid
