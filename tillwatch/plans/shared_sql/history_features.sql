-- The history numbered from the newest row, and one row for each of its rows and model features.
history AS (
    SELECT *,
        row_number() OVER (
            ORDER BY ts DESC, event_id DESC, user_id DESC, amount DESC, anomaly_score DESC, is_anomaly DESC,
                anomaly_label DESC, model_version DESC, phase DESC, drift_injected DESC, threshold_used DESC,
                risk_score_raw DESC, amount_vs_user_avg DESC, features_json DESC
        ) AS id,
        CASE WHEN json_valid(features_json) THEN if(len(json_keys(features_json)) > 0, features_json, NULL) END AS body
    FROM scored_events
),
stated_features AS (
    SELECT id, feature, CASE
        WHEN body IS NULL THEN fallback
        WHEN json_type(body, feature) = 'BOOLEAN' THEN json_extract(body, feature)::BOOLEAN::DOUBLE
        ELSE try_cast(json_extract_string(body, feature) AS DOUBLE)
    END AS value
    FROM (
        SELECT id, body,
            unnest([
                'amount', 'amount_zscore', 'tx_velocity_ratio', 'amount_vs_user_avg', 'is_high_risk_merchant',
                'is_odd_hour', 'location_match', 'device_known', 'risk_score_raw', 'hour_of_day', 'day_of_week'
            ]) AS feature,
            unnest([amount, 0, 0, amount_vs_user_avg, 0, 0, 0.5, 0.5, 0, 12, 3]) AS fallback
        FROM history
    )
),
features AS (SELECT id, feature, if(isfinite(value), value, 0) AS value FROM stated_features)
