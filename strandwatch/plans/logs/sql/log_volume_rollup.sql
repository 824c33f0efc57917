-- with: entries
SELECT (3 - grouping(log_date) - grouping(facility) - grouping(severity))::INT AS depth,
       log_date, facility, severity,
       count(*) AS n_entries, count(DISTINCT host) AS n_hosts, sum(strlen(line))::BIGINT AS n_bytes
FROM entries
GROUP BY ROLLUP (log_date, facility, severity)
HAVING count(*) > 0
