WITH scores AS (SELECT *, row_number() OVER (ORDER BY ts DESC, msg_id DESC) AS recency FROM anomaly_scores),
panels (panel, reading, yellow, red) AS (
    SELECT 'events_processed', count(*)::DOUBLE, 1000::DOUBLE, 100000::DOUBLE FROM scores
    UNION ALL SELECT 'anomalies_detected', count(*), 10, 100 FROM scores WHERE is_anomaly
    UNION ALL SELECT 'anomaly_rate_percent', 100 * count(*) FILTER (is_anomaly) / nullif(count(*), 0), 5, 15
        FROM scores WHERE recency <= 1000
    UNION ALL SELECT 'model_version', arg_min(model_version, recency), NULL, NULL FROM scores
    UNION ALL SELECT 'threshold', arg_min(threshold_used, recency), 0.8, 0.9 FROM scores WHERE isfinite(threshold_used)
    UNION ALL SELECT 'drift_events', count(*), 5, 20 FROM drift_events
    UNION ALL SELECT 'seconds_since_drift',
        (epoch_us(greatest(max(ts), (SELECT max(ts) FROM scores))) - epoch_us(max(ts))) / 1e6, 300, 600
        FROM drift_events
    UNION ALL SELECT 'phase', arg_min(list_position(['normal', 'drift', 'attack'], phase) - 1, recency), 1, 2
        FROM scores
)
SELECT panel, reading,
    CASE
        WHEN red IS NULL THEN 'blue'
        WHEN reading >= red THEN 'red'
        WHEN reading >= yellow THEN 'yellow'
        ELSE 'green'
    END AS colour,
    if(panel = 'phase', ['NORMAL', 'DRIFT', 'ATTACK'][reading::BIGINT + 1], NULL) AS caption
FROM panels
