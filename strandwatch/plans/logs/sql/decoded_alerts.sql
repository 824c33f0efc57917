-- with: severities
SELECT d.*, severity
FROM (
    SELECT topic, partition_no, msg_offset, msg_time, decoded,
           CASE WHEN decoded THEN json_keys(parsed)[1] END AS label,
           CASE WHEN decoded THEN json_extract_string(parsed, '$.*')[1] END AS line
    FROM (
        SELECT *, CASE WHEN json_valid(msg_value) AND NOT regexp_matches(msg_value, ',\s*}\s*$')
                       THEN msg_value END AS parsed,
               coalesce(json_type(parsed) = 'OBJECT' AND json_type(parsed, '$.*') = ['VARCHAR'], false) AS decoded
        FROM (SELECT DISTINCT * FROM alert_records)
    )
) d LEFT JOIN severities ON substr(line, 1, 1) = digit
