-- with: entries
WITH ordered AS (
    SELECT *, lag(severity, 1, 7) OVER in_order AS before,
           min(CASE WHEN severity > 4 THEN ts END) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
               AS recovered
    FROM entries WHERE severity <> 4
    WINDOW in_order AS (PARTITION BY host, program ORDER BY ts, severity)
)
SELECT program, count(*) AS n_episodes, count(*) - count(recovered) AS n_open,
       median(date_diff('second', ts, recovered))::DOUBLE AS median_seconds,
       max(date_diff('second', ts, recovered)) AS max_seconds
FROM ordered
WHERE severity < 4 AND before > 4
GROUP BY program
