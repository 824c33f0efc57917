-- with: listed_codons
WITH codons AS (
    SELECT code_file, regexp_full_match(codon, '[ACGT]{3}') AS plain, count(DISTINCT line_no) AS n_lines
    FROM listed_codons WHERE NOT compat GROUP BY code_file, codon
), files AS (
    SELECT code_file,
           (SELECT count(*) FROM code_fields c WHERE c.code_file = f.code_file AND len(fields) < 3) AS n_bad,
           (SELECT count(*) FROM code_fields c
            WHERE c.code_file = f.code_file AND regexp_matches(content, '\t\t')) AS n_stray
    FROM (SELECT DISTINCT code_file FROM codon_table_lines) f
)
SELECT code_file, n_bad = 0 AS usable, n_bad AS n_bad_lines, n_stray AS n_stray_tab_lines,
       count(plain) AS n_codons, 64 - count(*) FILTER (plain) AS n_missing,
       count(*) FILTER (NOT plain) AS n_odd, count(*) FILTER (n_lines > 1) AS n_redefined
FROM files LEFT JOIN codons USING (code_file)
GROUP BY code_file, n_bad, n_stray
