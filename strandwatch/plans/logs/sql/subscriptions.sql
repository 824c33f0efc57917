-- with: checked_configs
SELECT * FROM checked_configs, (SELECT DISTINCT topic FROM syslog_records)
WHERE problem IS NULL AND try(regexp_full_match(topic, '(?i)' || in_pattern))
