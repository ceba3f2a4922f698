WITH scores AS (
    SELECT epoch_us(arrived_at) AS us, count(*) OVER so_far AS n, count(*) FILTER (is_anomaly) OVER so_far AS flagged,
        100 * avg(coalesce(is_anomaly, false)::INT) OVER (ORDER BY arrived_at, msg_id ROWS 999 PRECEDING) AS rate,
        last_value(model_version IGNORE NULLS) OVER so_far AS model_version,
        last_value(if(isfinite(threshold_used), threshold_used, NULL) IGNORE NULLS) OVER so_far AS threshold,
        last_value(if(phase IN ('normal', 'drift', 'attack'), phase, NULL) IGNORE NULLS) OVER so_far AS phase
    FROM anomaly_scores WINDOW so_far AS (ORDER BY arrived_at, msg_id ROWS UNBOUNDED PRECEDING)
    QUALIFY msg_id = max(msg_id) OVER (PARTITION BY arrived_at)
),
drifts AS (SELECT DISTINCT epoch_us(ts) AS us, count(*) OVER (ORDER BY ts) AS n FROM drift_events),
span AS (SELECT min(us) AS earliest, max(us) AS latest FROM (SELECT us FROM scores UNION ALL SELECT us FROM drifts)),
ticks AS (
    SELECT earliest, 10000000 * unnest(generate_series(ceil(earliest / 1e7)::BIGINT, ceil(latest / 1e7)::BIGINT)) AS us
    FROM span
)
SELECT make_timestamp(ticks.us) AS tick, coalesce(scores.n, 0) AS events_processed,
    coalesce(flagged, 0) AS anomalies_detected, if(scores.n >= 100, rate, NULL) AS anomaly_rate_percent,
    model_version, threshold, phase, coalesce(drifts.n, 0) AS n_drift_events,
    (ticks.us - coalesce(drifts.us, earliest)) / 1e6 AS seconds_since_drift
FROM ticks ASOF LEFT JOIN scores ON ticks.us >= scores.us ASOF LEFT JOIN drifts ON ticks.us >= drifts.us
