-- with: standard_code
WITH in_force AS (
    SELECT DISTINCT file_id, revision, line_no, line FROM fasta_revisions
    QUALIFY revision = max(revision) OVER (PARTITION BY file_id)
    UNION ALL
    SELECT file_id, 0, line_no, line FROM fasta_lines ANTI JOIN fasta_revisions USING (file_id)
), tokens AS (
    SELECT file_id, revision, (pos - 1) % 3 + 1 AS frame, substr(line, pos, 3) AS codon
    FROM (SELECT *, unnest(generate_series(1, length(line) - 2)) AS pos FROM in_force)
    WHERE NOT starts_with(line, '>')
)
SELECT file_id, amino_acid, revision,
       count(*) FILTER (frame = 1) AS rf1, count(*) FILTER (frame = 2) AS rf2,
       count(*) FILTER (frame = 3) AS rf3
FROM tokens JOIN standard_code USING (codon)
GROUP BY ALL
