-- with: alerts
WITH hours AS (
    SELECT host, date_trunc('hour', ts) AS hour_start, count(*) AS n_alerts, min(severity) AS worst_severity
    FROM alerts GROUP BY ALL
)
SELECT h.host, h.hour_start, h.n_alerts, coalesce(sum(p.n_alerts), 0)::BIGINT AS n_previous, h.worst_severity
FROM hours h LEFT JOIN hours p
  ON p.host = h.host AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR
GROUP BY h.host, h.hour_start, h.n_alerts, h.worst_severity
HAVING h.n_alerts >= 5 AND 24 * h.n_alerts >= 10 * n_previous
