-- with: alerts
SELECT host, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_alerts,
       count(DISTINCT program) AS n_programs, min(severity) AS worst_severity
FROM (
    SELECT *, count(*) FILTER (quiet > 300) OVER (PARTITION BY host ORDER BY ts) AS incident
    FROM (SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY host ORDER BY ts), ts) AS quiet FROM alerts)
)
GROUP BY host, incident
