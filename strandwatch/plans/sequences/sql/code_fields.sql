-- The lines of the codon tables that are not blank, split at runs of tabs and at single tabs.
SELECT code_file, line_no, rtrim(line, chr(9)) AS content,
       regexp_split_to_array(content, '\t+') AS fields, string_split(content, chr(9)) AS compat_fields
FROM codon_table_lines
WHERE trim(line, ' ' || chr(9)) <> ''
