WITH read AS (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_value AS line,
           try_cast(regexp_extract(msg_value, '^<(\d{1,3})>', 1) AS INT) AS priority,
           MAP {'emerg': 0, 'panic': 0, 'alert': 1, 'crit': 2, 'err': 3, 'error': 3}
               [lower(regexp_extract(msg_value, '^([A-Za-z]+),', 1))] AS named
    FROM syslog_records
)
SELECT topic, partition_no, msg_offset, if(named IS NULL, 'priority', 'name') AS notation,
       coalesce(named, priority % 8) AS severity, line
FROM read
WHERE named IS NOT NULL OR (priority <= 191 AND priority % 8 <= 3)
