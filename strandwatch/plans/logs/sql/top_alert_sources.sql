-- with: alerts
SELECT log_date, (row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, host, program))::INT AS place,
       host, program, count(*) AS n_alerts, min(severity) AS worst_severity,
       count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS day_share
FROM alerts
GROUP BY log_date, host, program
QUALIFY place <= 10
