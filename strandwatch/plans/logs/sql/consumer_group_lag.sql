-- with: messages, group_positions
SELECT consumer_group, p.topic, p.partition_no, next_offset, count(msg_offset) AS n_waiting,
       count(*) FILTER (severity <= 3) AS n_waiting_alerts, min(msg_time) AS oldest_waiting
FROM group_positions p LEFT JOIN (SELECT DISTINCT * FROM messages) m
  ON m.topic = p.topic AND m.partition_no = p.partition_no AND msg_offset >= next_offset
GROUP BY ALL
