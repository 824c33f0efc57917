-- with: record_proteins
WITH probes AS (
    SELECT probe_id, upper(trim(peptide, ' ')) AS wanted FROM peptide_probes
    WHERE regexp_full_match(peptide, ' *[ACDEFGHIKLMNPQRSTVWYacdefghiklmnpqrstvwy]+ *')
)
SELECT probe_id, file_id, header_line_no, frame + 3 * (place - 1) AS start_pos, frame
FROM (
    SELECT *, unnest(list_filter(generate_series(1, strlen(protein)),
                                 lambda i: residues[i:i + strlen(wanted) - 1] = encode(wanted))) AS place
    FROM (SELECT *, encode(protein) AS residues FROM record_proteins) JOIN probes ON contains(protein, wanted)
)
