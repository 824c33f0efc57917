-- with: alerts
SELECT program, regexp_replace(message, '[^ ]*[0-9][^ ]*', '<*>', 'g') AS template, count(*) AS n_alerts,
       count(DISTINCT host) AS n_hosts, min(severity) AS worst_severity, min(ts) AS first_ts, max(ts) AS last_ts,
       min(ts) > (SELECT max(ts) FROM alerts) - INTERVAL 24 HOUR AS is_new
FROM alerts
GROUP BY program, template
