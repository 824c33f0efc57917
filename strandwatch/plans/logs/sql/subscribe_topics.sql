SELECT * FROM syslog_records WHERE regexp_full_match(topic, '(?i)input')
