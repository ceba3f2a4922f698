WITH times AS (
    SELECT ts, true AS is_payment FROM raw_transactions UNION ALL SELECT arrived_at, false FROM anomaly_scores)
SELECT to_timestamp(t) AS tick, count(*) FILTER (is_payment) AS n_produced,
    count(*) FILTER (NOT is_payment) AS n_processed,
    n_produced / 60 AS produced_per_s, n_processed / 60 AS processed_per_s
FROM (SELECT is_payment, (epoch_us(ts) + 14999999) // 15000000 * 15 + unnest(range(0, 60, 15)) AS t FROM times)
GROUP BY t
