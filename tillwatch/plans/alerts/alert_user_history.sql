WITH moments AS (
    SELECT user_id, ts AS alert_ts, count(*) AS n_alerts
    FROM alerts WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT m.*, count(s.ts) AS n_events, count(*) FILTER (is_anomaly) AS n_anomalies,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
    max(anomaly_score) FILTER (isfinite(anomaly_score)) AS max_score,
    max(s.ts) AS last_event_ts
FROM moments m
LEFT JOIN scored_events s ON s.user_id = m.user_id AND epoch_us(alert_ts) - epoch_us(s.ts) BETWEEN 0 AND 86399999999
GROUP BY ALL
