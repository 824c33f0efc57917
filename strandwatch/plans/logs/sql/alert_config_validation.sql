-- with: subscriptions
SELECT config_id, c.problem,
       CASE WHEN c.problem IS NULL THEN count(DISTINCT topic) END AS n_topics,
       CASE WHEN c.problem IS NULL THEN count(msg_offset) END AS n_records
FROM checked_configs c
LEFT JOIN subscriptions USING (config_id)
LEFT JOIN (SELECT DISTINCT * FROM syslog_records) USING (topic)
GROUP BY config_id, c.problem
