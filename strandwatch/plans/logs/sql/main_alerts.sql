-- with: messages
SELECT * FROM messages WHERE severity <= 3 AND regexp_full_match(topic, '(?i)input')
