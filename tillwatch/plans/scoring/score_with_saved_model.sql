WITH RECURSIVE models AS (SELECT * FROM saved_models ORDER BY version DESC LIMIT 1),
-- include: event_features,
pairs AS (SELECT msg_id AS id, unnest((SELECT list(version) FROM models)) AS version FROM enriched_features),
-- include: tree_paths,
-- include: model_scores
SELECT id AS msg_id, version AS model_version, tree_score, deviation_score, anomaly_score,
    anomaly_score > 0.7 AS is_anomaly
FROM scores
