-- with: resolved_codons
SELECT code_file, codon, amino_acid, symbol, line_no
FROM resolved_codons
WHERE NOT compat AND code_file NOT IN (SELECT code_file FROM code_fields WHERE len(fields) < 3)
