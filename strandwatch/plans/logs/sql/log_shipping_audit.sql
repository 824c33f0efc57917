-- with: entries
WITH logged AS (
    SELECT line, max(n) AS logged
    FROM (SELECT line, count(*) AS n FROM log_file_lines GROUP BY line, file_path) GROUP BY line
), compared AS (
    SELECT line, logged, count(msg_offset) AS shipped FROM logged LEFT JOIN entries USING (line) GROUP BY ALL
)
SELECT host, log_date, sum(logged)::BIGINT AS n_logged, sum(shipped)::BIGINT AS n_shipped,
       sum(greatest(logged - shipped, 0))::BIGINT AS n_lost, sum(greatest(shipped - logged, 0))::BIGINT AS n_extra
FROM compared JOIN good_lines USING (line)
GROUP BY host, log_date
