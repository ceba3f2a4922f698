WITH messages AS (
    SELECT topic, ts, (epoch_us(ts) + 14999999) // 15000000 * 15 AS sent,
        (epoch_us(greatest(ts, arrived_at)) + 14999999) // 15000000 * 15 AS received
    FROM (
        SELECT 'raw_transactions' AS topic, ts, arrived_at FROM raw_transactions
        UNION ALL SELECT 'enriched_features', ts, arrived_at FROM enriched_features
        UNION ALL SELECT 'anomaly_scores', ts, arrived_at FROM anomaly_scores)),
ticks AS (SELECT topic, unnest(range(min(sent), max(received) + 1, 15)) AS t FROM messages GROUP BY topic),
sendings AS (SELECT topic, sent AS t, count(*) AS n FROM messages GROUP BY ALL),
waiting AS (
    SELECT topic, t, count(*) AS waits, min(ts) AS oldest
    FROM (SELECT topic, ts, unnest(range(sent, received, 15)) AS t FROM messages) GROUP BY ALL),
totals AS (
    SELECT *, sum(n) OVER (PARTITION BY topic ORDER BY t)::BIGINT AS n_sent, coalesce(waits, 0) AS n_waiting
    FROM ticks LEFT JOIN sendings USING (topic, t) LEFT JOIN waiting USING (topic, t))
SELECT topic, to_timestamp(t) AS tick, n_sent, n_sent - n_waiting AS n_received, n_waiting,
    (t * 1000000 - epoch_us(oldest)) / 1e6 AS oldest_wait_s
FROM totals
