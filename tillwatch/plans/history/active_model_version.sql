WITH promotions AS (SELECT version, min(trained_at) AS promoted_at FROM model_versions GROUP BY version),
dated AS (
    SELECT msg_id, ts, (SELECT max(version) FROM model_versions WHERE trained_at <= ts) AS version
    FROM raw_transactions
)
SELECT msg_id, ts, coalesce(version, 1) AS model_version, promoted_at,
    (epoch_us(ts) - epoch_us(promoted_at)) / 1e6 AS model_age_s
FROM dated LEFT JOIN promotions USING (version)
