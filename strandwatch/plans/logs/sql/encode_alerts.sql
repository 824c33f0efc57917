-- with: messages
SELECT line, severity, label, json_object(label, line)::VARCHAR AS alert FROM messages WHERE severity <= 3
