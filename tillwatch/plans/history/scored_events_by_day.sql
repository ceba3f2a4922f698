SELECT make_timestamp(epoch_us(ts))::DATE AS event_date, count(*) AS n_rows,
    count(*) FILTER (is_anomaly) AS n_anomalies,
    count(DISTINCT user_id) AS n_users, count(DISTINCT event_id) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
FROM scored_events
GROUP BY ALL
