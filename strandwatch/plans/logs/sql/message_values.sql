SELECT msg_value AS line FROM syslog_records
