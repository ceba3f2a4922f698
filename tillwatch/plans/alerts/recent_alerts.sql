SELECT (row_number() OVER (ORDER BY ts DESC, user_id DESC, severity DESC, amount DESC, anomaly_score DESC))::INTEGER
        AS recency,
    ts, user_id, severity, amount, anomaly_score
FROM alerts
QUALIFY recency <= 20
