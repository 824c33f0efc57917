-- with: good_lines
SELECT topic, partition_no, msg_offset, g.severity, g.facility, g.ts, g.host, g.tag, g.message, error
FROM syslog_records
JOIN parsed_lines p ON p.line IS NOT DISTINCT FROM msg_value
LEFT JOIN good_lines g ON g.line = msg_value
