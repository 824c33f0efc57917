-- with: entries
SELECT c.topic, c.partition_no, c.msg_offset, c.host, c.ts, c.severity, count(*) AS n_warnings,
       max(date_diff('second', w.ts, c.ts)) AS lead_seconds
FROM entries c JOIN entries w ON w.host = c.host AND w.ts < c.ts AND w.ts >= c.ts - INTERVAL 600 SECOND
WHERE c.severity <= 2 AND w.severity = 4
GROUP BY ALL
