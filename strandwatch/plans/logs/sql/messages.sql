-- with: severities
-- Every captured row with the severity of its first character, if that is one.
SELECT r.*, msg_value AS line, severity, label, compat_label
FROM syslog_records r LEFT JOIN severities ON substr(msg_value, 1, 1) = digit
