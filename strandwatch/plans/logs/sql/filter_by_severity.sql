-- with: messages
SELECT line, severity FROM messages WHERE severity <= 3
