-- with: decoded_alerts
SELECT * EXCLUDE (topic) FROM decoded_alerts WHERE topic = 'output'
