-- with: parsed_lines
SELECT * EXCLUDE (error) FROM parsed_lines WHERE error IS NULL
