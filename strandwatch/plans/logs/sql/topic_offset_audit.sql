WITH offsets AS (
    SELECT topic, partition_no, msg_offset, count(*) AS copies, bool_or(msg_value IS NULL) AS is_null,
           coalesce(msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset), 0)
               AS gap
    FROM syslog_records GROUP BY topic, partition_no, msg_offset
)
SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS n_records, sum(copies - 1)::BIGINT AS n_repeats, sum(gap)::BIGINT AS n_missing,
       count(*) FILTER (gap > 0) AS n_gaps, max(gap) AS longest_gap, count(*) FILTER (is_null) AS n_null_values
FROM offsets
GROUP BY topic, partition_no
