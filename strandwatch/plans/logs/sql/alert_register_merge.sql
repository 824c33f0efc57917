-- with: good_lines
SELECT host, program, severity, count(*) AS n_alerts, min(ts) AS first_ts, max(ts) AS last_ts,
       first(message ORDER BY ts DESC, message DESC) AS last_message,
       CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END
           AS change_kind
FROM (SELECT *, line IN (SELECT line FROM replay_alerts WHERE decoded) AS is_old FROM good_lines)
WHERE severity <= 3 AND (is_old OR line IN (SELECT msg_value FROM syslog_records))
GROUP BY host, program, severity
