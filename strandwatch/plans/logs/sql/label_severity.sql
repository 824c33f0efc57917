-- with: messages
SELECT line, severity, label FROM messages
