-- with: record_proteins
WITH peptides AS (
    SELECT unnest(regexp_extract_all(substr(protein, skip + 1), '.{8}')) AS peptide
    FROM record_proteins, range(8) AS skips(skip)
)
SELECT occurrences, count(*) AS n_peptides
FROM (SELECT count(*) AS occurrences FROM peptides WHERE NOT regexp_matches(peptide, '[X*]') GROUP BY peptide)
GROUP BY occurrences
