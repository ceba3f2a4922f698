WITH RECURSIVE clocked AS (SELECT *, epoch_us(arrived_at) AS us FROM anomaly_scores WHERE event_id IS NOT NULL),
-- include: triaged_anomalies
SELECT ts, event_id, user_id, anomaly_score, severity, amount, phase, 'stored' AS origin FROM alerts
UNION ALL
SELECT ts, event_id, user_id, anomaly_score, severity, amount, phase, 'inserted'
FROM anomalies ANTI JOIN alerts USING (event_id, severity)
QUALIFY row_number() OVER (PARTITION BY event_id, severity ORDER BY us, msg_id) = 1
