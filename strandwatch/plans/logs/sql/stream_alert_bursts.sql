-- with: alerts
SELECT host, time_bucket(INTERVAL 2 MINUTE, ts) - to_minutes(back) AS window_start, count(*) AS n_alerts,
       min(severity) AS worst_severity
FROM alerts, range(0, 10, 2) AS steps(back)
GROUP BY ALL
HAVING count(*) >= 10
