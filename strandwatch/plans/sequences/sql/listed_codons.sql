-- with: code_fields
-- Every codon that a line lists, in the corrected and in the compatible reading.
SELECT compat, code_file, trim(item, ' ') AS codon, trim(parts[1], ' ') AS amino_acid,
       trim(parts[2], ' ') AS symbol, line_no
FROM (
    SELECT false AS compat, code_file, line_no, fields AS parts FROM code_fields
    UNION ALL
    SELECT true, code_file, line_no, compat_fields FROM code_fields
), unnest(string_split(parts[3], ',')) AS items(item)
WHERE trim(item, ' ') <> ''
