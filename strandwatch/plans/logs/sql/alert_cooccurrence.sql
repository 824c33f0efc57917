-- with: alerts
WITH present AS (
    SELECT *, count(*) OVER (PARTITION BY program) AS n
    FROM (SELECT DISTINCT host, time_bucket(INTERVAL 5 MINUTE, ts) AS slot, program FROM alerts)
)
SELECT a.program AS program_a, b.program AS program_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT (host, slot)) FROM present) / (a.n * b.n) AS lift
FROM present a JOIN present b ON a.host = b.host AND a.slot = b.slot AND a.program < b.program
GROUP BY a.program, b.program, a.n, b.n
