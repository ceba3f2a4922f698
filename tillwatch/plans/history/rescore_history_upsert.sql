WITH RECURSIVE models AS (SELECT * FROM saved_models ORDER BY version DESC LIMIT 1),
-- include: history_features,
pairs AS (SELECT id, version FROM history JOIN models ON model_version IS NULL OR model_version < version),
-- include: tree_paths,
-- include: model_scores
SELECT h.ts, h.event_id, h.user_id,
    coalesce(s.version, h.model_version) AS model_version,
    coalesce(s.anomaly_score, h.anomaly_score) AS anomaly_score,
    coalesce(s.anomaly_score > 0.7, h.is_anomaly) AS is_anomaly,
    s.id IS NOT NULL AS rescored
FROM history h LEFT JOIN scores s ON s.id = h.id
