WITH readings AS (
    SELECT phase,
        unnest([
            'amount', 'amount_zscore', 'tx_velocity_ratio', 'amount_vs_user_avg', 'is_high_risk_merchant',
            'is_odd_hour', 'location_match', 'device_known', 'risk_score_raw', 'hour_of_day', 'day_of_week'
        ]) AS feature,
        unnest([
            amount, amount_zscore, tx_velocity_ratio, amount_vs_user_avg, is_high_risk_merchant,
            is_odd_hour, location_match::INTEGER, device_known::INTEGER, risk_score_raw, hour_of_day, day_of_week
        ]) AS stated
    FROM enriched_features
    WHERE phase IN ('normal', 'drift', 'attack')
),
profile AS (
    SELECT phase, feature, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT *, if(isfinite(stated), stated, NULL) AS x FROM readings)
    GROUP BY phase, feature
)
SELECT p.*, (p.mean_value - n.mean_value) / nullif(n.std_value, 0) AS shift
FROM profile p LEFT JOIN profile n ON n.feature = p.feature AND n.phase = 'normal'
