WITH counted AS (
    SELECT anomaly_score, (epoch_us(arrived_at) + 14999999) // 15000000 * 15 + unnest([0, 15, 30, 45]) AS t
    FROM anomaly_scores
    WHERE isfinite(anomaly_score)
),
compared AS (
    SELECT *, unnest(['0.0', '0.1', '0.2', '0.3', '0.4', '0.5', '0.6', '0.7', '0.8', '0.9', '1.0', '+Inf']) AS le
    FROM counted
)
SELECT to_timestamp(t) AS tick, le, count(*) FILTER (anomaly_score <= le::DOUBLE) AS n_cumulative,
    n_cumulative / 60 AS rate_per_s
FROM compared
GROUP BY t, le
