-- with: main_alerts
SELECT 'output' AS topic, NULL::VARCHAR AS msg_key, json_object(compat_label, line)::VARCHAR AS msg_value
FROM main_alerts
