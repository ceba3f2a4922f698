WITH RECURSIVE clocked AS (SELECT *, epoch_us(arrived_at) AS us FROM anomaly_scores),
-- include: triaged_anomalies
SELECT 'events_produced' AS counter, '' AS label_set, count(*) AS total FROM raw_transactions
UNION ALL SELECT 'events_enriched', '', count(*) FROM enriched_features
UNION ALL SELECT 'events_processed', '', count(*) FROM anomaly_scores
UNION ALL SELECT 'anomalies_detected', '', count(*) FROM anomaly_scores WHERE is_anomaly
UNION ALL SELECT 'retraining_runs', '', count(*) FROM retraining_triggers
UNION ALL SELECT 'model_promotions', '', count(*) FROM model_versions
UNION ALL
SELECT 'alerts_fired', severity, count(ts)
FROM (VALUES ('LOW'), ('MEDIUM'), ('HIGH'), ('CRITICAL')) known(severity)
LEFT JOIN (FROM triaged_anomalies WHERE fired) USING (severity)
GROUP BY severity
UNION ALL
SELECT 'drift_events', drift_type || '/' || feature, count(ts)
FROM (VALUES ('data', 'amount'), ('data', 'amount_zscore'), ('data', 'anomaly_score'), ('concept', 'error_rate'))
    known(drift_type, feature)
LEFT JOIN drift_events USING (drift_type, feature)
GROUP BY drift_type, feature
UNION ALL SELECT 'alerts_deduplicated', '', count(*) FROM triaged_anomalies WHERE NOT fired
