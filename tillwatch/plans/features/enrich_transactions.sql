WITH
-- include: payments
SELECT msg_id, event_id, user_id, ts,
    avg(amount) OVER minute AS amount_mean_60s,
    coalesce(stddev_samp(amount) OVER minute, 0) AS amount_std_60s,
    (amount - amount_mean_60s) / greatest(amount_std_60s, 1) AS amount_zscore,
    coalesce(transactions_last_hour, 1) / 4 AS tx_velocity_ratio,
    if(merchant_category IN ('crypto', 'wire_transfer'), 1, 0) AS is_high_risk_merchant,
    if(coalesce(hour_of_day, 0) BETWEEN 0 AND 5, 1, 0) AS is_odd_hour,
    (
        if(NOT location_match, 1, 0) + if(NOT device_known, 1, 0) + is_high_risk_merchant + is_odd_hour
        + if(round(amount_zscore, 4) > 3, 1, 0)
    )::DOUBLE AS risk_score_raw
FROM payments
WINDOW minute AS (PARTITION BY user_id ORDER BY us RANGE 59999999 PRECEDING)
