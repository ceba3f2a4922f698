WITH RECURSIVE models AS (SELECT * FROM saved_models),
-- include: event_features,
pairs AS (
    SELECT msg_id AS id, (SELECT max(version) FROM models WHERE saved_at <= arrived_at) AS version
    FROM enriched_features
),
-- include: tree_paths,
-- include: model_scores
SELECT id AS msg_id, coalesce(version, 1) AS model_version, coalesce(s.anomaly_score, 0) AS anomaly_score,
    coalesce(s.anomaly_score, 0) > 0.7 AS is_anomaly
FROM pairs LEFT JOIN scores s USING (id, version)
