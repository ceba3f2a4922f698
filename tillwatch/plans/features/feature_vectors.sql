WITH
-- include: event_features
SELECT * RENAME (id AS msg_id)
FROM features PIVOT (
    max(value) FOR feature IN (
        'amount', 'amount_zscore', 'tx_velocity_ratio', 'amount_vs_user_avg', 'is_high_risk_merchant',
        'is_odd_hour', 'location_match', 'device_known', 'risk_score_raw', 'hour_of_day', 'day_of_week'
    )
)
