WITH events AS (
    SELECT *, is_anomaly IS TRUE AS flagged, coalesce(anomaly_label, 0) = 1 AS fraud
    FROM anomaly_scores
    QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, msg_id) = 1
)
SELECT make_timestamp(epoch_us(ts))::DATE AS event_date,
    coalesce(model_version, 0) AS model_version,
    coalesce(phase, 'unknown') AS phase,
    count(*) FILTER (flagged AND fraud) AS tp,
    count(*) FILTER (flagged AND NOT fraud) AS fp,
    count(*) FILTER (NOT flagged AND fraud) AS fn,
    count(*) FILTER (NOT flagged AND NOT fraud) AS tn,
    (fp + fn) / count(*) AS error_rate,
    tp / nullif(tp + fp, 0) AS flag_precision,
    tp / nullif(tp + fn, 0) AS flag_recall
FROM events
GROUP BY 1, 2, 3
