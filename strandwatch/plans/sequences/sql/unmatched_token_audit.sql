-- with: split_reading_frames, standard_code
SELECT file_id, frame, count(*) AS n_tokens, count(*) FILTER (kind = 'matched') AS n_matched,
       count(*) FILTER (kind = 'short') AS n_short, count(*) FILTER (kind = 'unknown') AS n_unknown,
       count(*) FILTER (kind = 'masked') AS n_masked, count(*) FILTER (kind = 'other') AS n_other
FROM (
    SELECT file_id, frame,
           CASE WHEN amino_acid IS NOT NULL THEN 'matched'
                WHEN length(codon) < 3 THEN 'short'
                WHEN regexp_matches(codon, '[Nn]') THEN 'unknown'
                WHEN regexp_full_match(codon, '[ACGTacgt]+') AND codon <> upper(codon) THEN 'masked'
                ELSE 'other' END AS kind
    FROM split_reading_frames LEFT JOIN standard_code USING (codon)
)
GROUP BY file_id, frame
