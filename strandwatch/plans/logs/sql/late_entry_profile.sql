-- with: entries
SELECT topic, wait_seconds, count(*) AS n_entries, count(*) FILTER (lateness > wait_seconds) AS n_late,
       count(*) FILTER (lateness > wait_seconds AND severity <= 3) AS n_late_alerts
FROM (
    SELECT *, date_diff('second', ts, max(ts) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset))
              AS lateness
    FROM entries
), unnest([0, 60, 600, 3600, 86400]) AS waits(wait_seconds)
GROUP BY topic, wait_seconds
