-- with: entries
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, severity, label, count(*) AS n_entries,
       count(DISTINCT host) AS n_hosts
FROM entries JOIN severities USING (severity)
GROUP BY ALL
