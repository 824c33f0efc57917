-- with: messages, parsed_lines
SELECT topic, error, count(*) AS n_records, count(*) FILTER (m.severity <= 3) AS n_alerting,
       count(DISTINCT msg_key) AS n_senders
FROM (SELECT DISTINCT * FROM messages) m JOIN parsed_lines p ON p.line IS NOT DISTINCT FROM m.line
WHERE error IS NOT NULL
GROUP BY topic, error
