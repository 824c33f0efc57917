-- with: alerts
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY host, program ORDER BY msg_time, topic, partition_no, msg_offset)
              AS place
    FROM alerts
), walk AS (
    SELECT host, program, place, place AS sent_place, msg_time AS sent_at FROM queue WHERE place = 1
    UNION ALL
    SELECT q.host, q.program, q.place,
           if(q.msg_time >= sent_at + INTERVAL 600 SECOND, q.place, sent_place),
           if(q.msg_time >= sent_at + INTERVAL 600 SECOND, q.msg_time, sent_at)
    FROM walk w JOIN queue q ON q.host = w.host AND q.program = w.program AND q.place = w.place + 1
)
SELECT topic, partition_no, msg_offset, msg_time, host, program, severity, n_held
FROM queue
JOIN (SELECT host, program, sent_place AS place, count(*) - 1 AS n_held FROM walk GROUP BY host, program, sent_place)
    USING (host, program, place)
