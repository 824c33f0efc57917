-- with: main_alerts
SELECT DISTINCT line, label FROM main_alerts
