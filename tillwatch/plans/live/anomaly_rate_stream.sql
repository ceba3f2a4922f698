WITH counted AS (
    SELECT is_anomaly, (epoch_us(ts) + 14999999) // 15000000 * 15 + unnest([0, 15, 30, 45]) AS t
    FROM anomaly_scores
    WHERE epoch_us(arrived_at) - epoch_us(ts) <= 600000000
)
SELECT to_timestamp(t) AS tick, count(*) AS n_events, count(*) FILTER (is_anomaly) AS n_anomalies,
    n_anomalies / 60 AS anomalies_per_s
FROM counted
GROUP BY t
