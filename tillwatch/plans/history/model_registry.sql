WITH known AS (
    SELECT version FROM saved_models UNION SELECT version FROM model_versions
    UNION SELECT model_version FROM scored_events
)
SELECT k.version,
    k.version IN (SELECT version FROM saved_models) AS has_model,
    (SELECT count(DISTINCT trained_at) FROM model_versions WHERE version = k.version) AS n_promotions,
    (SELECT min(trained_at) FROM model_versions WHERE version = k.version) AS promoted_at,
    (SELECT min(trained_at) FROM model_versions WHERE version > k.version) AS replaced_at,
    (SELECT count(*) FROM scored_events WHERE model_version = k.version) AS n_scored,
    (SELECT min(ts) FROM scored_events WHERE model_version = k.version) AS first_used,
    (SELECT max(ts) FROM scored_events WHERE model_version = k.version) AS last_used
FROM known k
WHERE k.version IS NOT NULL
