WITH messages AS (
    SELECT 'raw_transactions' AS topic, msg_id, arrived_at, event_id, user_id, ts FROM raw_transactions
    UNION ALL SELECT 'enriched_features', msg_id, arrived_at, event_id, user_id, ts FROM enriched_features
    UNION ALL SELECT 'anomaly_scores', msg_id, arrived_at, event_id, user_id, ts FROM anomaly_scores
),
marked AS (
    SELECT *, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay_s,
        row_number() OVER (PARTITION BY topic, event_id ORDER BY arrived_at, msg_id) AS delivery,
        max(ts) OVER (PARTITION BY topic, user_id ORDER BY arrived_at, msg_id) AS newest_ts
    FROM messages
)
SELECT topic, to_timestamp(epoch_us(arrived_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS n_messages,
    count(event_id) FILTER (delivery > 1) AS n_redelivered,
    count(*) FILTER (delay_s > 60) AS n_late,
    count(user_id) FILTER (newest_ts > ts) AS n_out_of_order,
    max(delay_s) AS max_delay_s
FROM marked
GROUP BY ALL
