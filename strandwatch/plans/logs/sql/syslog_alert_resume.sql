-- with: main_alerts, group_positions
SELECT DISTINCT topic, partition_no, msg_offset, compat_label AS label, line
FROM main_alerts JOIN group_positions USING (topic, partition_no)
WHERE consumer_group = 'alerts-main' AND msg_offset >= next_offset
