-- with: tokens_and_prefixes, resolved_codons
SELECT amino_acid, frame,
       count(*) FILTER (NOT compat AND NOT in_header AND NOT is_prefix) AS corrected_n,
       count(*) FILTER (compat AND NOT is_prefix) AS frames_job_n,
       count(*) FILTER (compat) AS report_job_n
FROM tokens_and_prefixes JOIN resolved_codons USING (codon)
WHERE code_file = 'stray_tab.txt'
GROUP BY amino_acid, frame
HAVING corrected_n + report_job_n > 0
