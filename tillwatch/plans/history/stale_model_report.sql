WITH dated AS (
    SELECT *, coalesce((SELECT max(version) FROM model_versions WHERE trained_at <= arrived_at), 1) AS expected_version
    FROM anomaly_scores
    WHERE model_version IS NOT NULL
)
SELECT expected_version, model_version AS used_version,
    CASE sign(model_version - expected_version) WHEN -1 THEN 'stale' WHEN 0 THEN 'current' ELSE 'ahead' END AS status,
    count(*) AS n_rows, count(*) FILTER (is_anomaly) AS n_anomalies,
    min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM dated
GROUP BY ALL
