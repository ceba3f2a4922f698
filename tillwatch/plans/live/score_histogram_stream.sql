WITH compared AS (
    SELECT coalesce(model_version, 0) AS model_version, anomaly_score,
        unnest(['0.0', '0.1', '0.2', '0.3', '0.4', '0.5', '0.6', '0.7', '0.8', '0.9', '1.0', '+Inf']) AS le
    FROM anomaly_scores
    WHERE isfinite(anomaly_score)
)
SELECT model_version, le, count(*) FILTER (anomaly_score <= le::DOUBLE) AS n_cumulative,
    n_cumulative - lag(n_cumulative, 1, 0) OVER (PARTITION BY model_version ORDER BY le::DOUBLE) AS n_bucket
FROM compared
GROUP BY model_version, le
