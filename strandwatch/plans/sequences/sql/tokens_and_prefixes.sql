-- with: line_tokens
-- The tokens of every line, and the one or two characters that frames 2 and 3 skip.
SELECT frame, codon, in_header, false AS is_prefix FROM line_tokens
UNION ALL
SELECT 2, substr(line, 1, 1), starts_with(line, '>'), true FROM fasta_lines
UNION ALL
SELECT 3, substr(line, 1, 2), starts_with(line, '>'), true FROM fasta_lines
