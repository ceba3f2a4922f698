WITH RECURSIVE clocked AS (SELECT *, epoch_us(ts) AS us FROM anomaly_scores),
-- include: triaged_anomalies
SELECT msg_id, ts, event_id, user_id, anomaly_score, severity, amount, phase FROM triaged_anomalies WHERE fired
