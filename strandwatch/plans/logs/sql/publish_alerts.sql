-- with: encode_alerts
SELECT 'output' AS topic, NULL::VARCHAR AS msg_key, alert AS msg_value FROM encode_alerts
