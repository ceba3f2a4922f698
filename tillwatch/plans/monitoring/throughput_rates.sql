WITH counted AS (
    SELECT epoch_us(ts) AS us, 'produced' AS stage, false AS is_anomaly FROM raw_transactions
    UNION ALL SELECT epoch_us(ts), 'processed', is_anomaly FROM anomaly_scores
),
ticks AS (
    SELECT unnest(range((min(us) + 14999999) // 15000000 * 15000000, max(us) + 15000000, 15000000)) AS t
    FROM counted
)
SELECT make_timestamptz(t) AS tick,
    count(*) FILTER (stage = 'produced') / 60 AS produced_per_s,
    count(*) FILTER (stage = 'processed') / 60 AS processed_per_s,
    count(*) FILTER (is_anomaly) / 60 AS anomalies_per_s
FROM ticks LEFT JOIN counted ON us > t - 60000000 AND us <= t
GROUP BY t
