-- with: replay_alerts
SELECT line, label, min(file_path) AS file_path
FROM log_file_lines JOIN severities ON substr(line, 1, 1) = digit AND severity <= 3
WHERE line NOT IN (SELECT line FROM replay_alerts WHERE decoded)
GROUP BY line, label
