WITH
-- include: history_features
SELECT id::INTEGER AS recency, ts, event_id, id <= 200 AS is_shadow, body IS NULL AS used_fallback,
    coalesce(anomaly_label, 0) AS anomaly_label, vectors.* EXCLUDE (id)
FROM history JOIN (
    FROM features PIVOT (
        max(value) FOR feature IN (
            'amount', 'amount_zscore', 'tx_velocity_ratio', 'amount_vs_user_avg', 'is_high_risk_merchant',
            'is_odd_hour', 'location_match', 'device_known', 'risk_score_raw', 'hour_of_day', 'day_of_week'
        )
    )
) vectors USING (id)
WHERE id <= 50000
