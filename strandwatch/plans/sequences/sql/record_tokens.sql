-- with: record_sequences
-- The base at every position of every record, and the triplet that starts there if it is whole.
SELECT *, ((pos - 1) % 3 + 1)::INT AS frame,
       base || lead(base) OVER along || lead(base, 2) OVER along AS codon
FROM (
    SELECT file_id, header_line_no, n_bases, unnest(string_split(bases, '')) AS base,
           unnest(generate_series(1, n_bases)) AS pos
    FROM (SELECT *, length(bases) AS n_bases FROM record_sequences WHERE bases <> '')
)
WINDOW along AS (PARTITION BY file_id, header_line_no ORDER BY pos)
