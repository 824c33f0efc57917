-- with: entries
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY ts, topic, partition_no, msg_offset) AS place
    FROM entries
)
SELECT c.topic, c.partition_no, c.msg_offset, c.host, c.ts, c.line,
       coalesce(list(e.line ORDER BY e.place) FILTER (e.line IS NOT NULL), []) AS earlier_lines
FROM (SELECT *, unnest(range(place - 5, place)) AS earlier FROM ordered WHERE severity <= 2) c
LEFT JOIN ordered e ON e.host = c.host AND e.place = earlier AND e.ts >= c.ts - INTERVAL 600 SECOND
GROUP BY c.topic, c.partition_no, c.msg_offset, c.host, c.ts, c.line
