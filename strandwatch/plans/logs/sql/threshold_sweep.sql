-- with: messages
SELECT topic, s.severity AS threshold, s.label,
       count(*) FILTER (m.severity = s.severity) AS n_at_level,
       count(*) FILTER (m.severity <= s.severity) AS n_alerts,
       count(*) FILTER (m.severity IS NULL) AS n_malformed, n_alerts / count(*) AS alert_share
FROM messages m, severities s
GROUP BY topic, s.severity, s.label
