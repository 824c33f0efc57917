-- with: entries
SELECT host, arg_max(ts, place) AS last_ts, arg_max(severity, place) AS last_severity,
       arg_max(message, place) AS last_message, arg_max(ts, place) FILTER (severity <= 3) AS last_alert_ts,
       arg_max(message, place) FILTER (severity <= 3) AS last_alert_message
FROM (SELECT *, row_number() OVER (ORDER BY ts, topic, partition_no, msg_offset) AS place FROM entries)
GROUP BY host
