WITH RECURSIVE clocked AS (SELECT *, epoch_us(arrived_at) AS us FROM anomaly_scores),
-- include: triaged_anomalies
SELECT msg_id, arrived_at AS fired_at, event_id, user_id, anomaly_score, severity, amount, phase,
    severity IN ('HIGH', 'CRITICAL') AS notify
FROM triaged_anomalies
WHERE fired
