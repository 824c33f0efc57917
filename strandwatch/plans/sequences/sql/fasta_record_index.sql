-- with: record_sequences
SELECT file_id, header_line_no, regexp_extract(header, '^>([^ \t]*)', 1) AS record_name, n_lines,
       length(bases) AS n_bases,
       length(regexp_replace(bases, '[^GCgc]', '', 'g')) AS n_gc,
       length(regexp_replace(bases, '[^Nn]', '', 'g')) AS n_unknown,
       length(regexp_replace(bases, '[^a-z]', '', 'g')) AS n_masked
FROM record_sequences
