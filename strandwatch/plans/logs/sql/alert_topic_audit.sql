-- with: decoded_alerts
SELECT topic, a.label, count(*) AS n_records, count(line) - count(DISTINCT line) AS n_repeats,
       count(*) FILTER (decoded AND (s.label IS NULL OR a.label NOT IN (s.label, compat_label, 'alert:')))
           AS n_mislabelled
FROM decoded_alerts a LEFT JOIN severities s USING (severity)
GROUP BY topic, a.label
