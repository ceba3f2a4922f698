-- One row for each enriched event and model feature.
features AS (
    UNPIVOT (
        SELECT msg_id AS id, coalesce(list_filter([COLUMNS([
            'amount', 'amount_zscore', 'tx_velocity_ratio', 'amount_vs_user_avg', 'is_high_risk_merchant',
            'is_odd_hour', 'location_match', 'device_known', 'risk_score_raw', 'hour_of_day', 'day_of_week'
        ])::DOUBLE], lambda x: isfinite(x))[1], 0) AS "\0"
        FROM enriched_features
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE value
)
