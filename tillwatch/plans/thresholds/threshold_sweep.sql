WITH verdicts AS (
    SELECT threshold_pct, s.ts,
        if(isfinite(anomaly_score), anomaly_score, 0) > threshold_pct / 100 AS flagged,
        coalesce(anomaly_label, 0) = 1 AS fraud
    FROM range(50, 96) t(threshold_pct) LEFT JOIN scored_events s ON true
)
SELECT threshold_pct::INTEGER AS threshold_pct,
    count(ts) FILTER (flagged AND fraud) AS tp,
    count(ts) FILTER (flagged AND NOT fraud) AS fp,
    count(ts) FILTER (NOT flagged AND fraud) AS fn,
    count(ts) FILTER (NOT flagged AND NOT fraud) AS tn,
    (tp + fp) / nullif(count(ts), 0) AS flagged_rate,
    (tp + tn) / nullif(count(ts), 0) AS accuracy,
    flagged_rate BETWEEN 0.001 AND 0.05 AS in_band
FROM verdicts
GROUP BY 1
