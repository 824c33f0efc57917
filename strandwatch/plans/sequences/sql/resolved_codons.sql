-- with: listed_codons
SELECT * FROM listed_codons
QUALIFY row_number() OVER (PARTITION BY compat, code_file, codon ORDER BY line_no DESC) = 1
