-- with: good_lines
SELECT * FROM (SELECT DISTINCT * FROM syslog_records) JOIN good_lines ON line = msg_value
