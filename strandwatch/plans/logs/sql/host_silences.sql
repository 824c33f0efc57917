-- with: entries
SELECT host, ts AS silent_from, lead(ts) OVER (PARTITION BY host ORDER BY ts) AS silent_until,
       date_diff('second', ts, coalesce(silent_until, max(ts) OVER ())) AS n_seconds,
       min(severity) AS last_severity
FROM entries
GROUP BY host, ts
QUALIFY n_seconds > 6 * 3600
