-- with: entries
SELECT host, log_date,
       count(*) FILTER (severity = 0) AS n_emerg, count(*) FILTER (severity = 1) AS n_alert,
       count(*) FILTER (severity = 2) AS n_crit, count(*) FILTER (severity = 3) AS n_err,
       count(*) FILTER (severity = 4) AS n_warn, count(*) FILTER (severity = 5) AS n_notice,
       count(*) FILTER (severity = 6) AS n_info, count(*) FILTER (severity = 7) AS n_debug,
       avg((severity <= 3)::INT) AS severe_share
FROM entries
GROUP BY host, log_date
