WITH RECURSIVE models AS (SELECT * FROM saved_models),
-- include: event_features,
pairs AS (SELECT msg_id AS id, unnest((SELECT list(version) FROM models)) AS version FROM enriched_features),
-- include: tree_paths,
-- include: model_scores,
verdicts AS (
    SELECT version, coalesce(phase, 'unknown') AS phase, anomaly_score > 0.7 AS flagged,
        coalesce(anomaly_label, 0) = 1 AS fraud
    FROM scores JOIN enriched_features ON id = msg_id
)
SELECT version, phase,
    count(*) FILTER (flagged AND fraud) AS tp,
    count(*) FILTER (flagged AND NOT fraud) AS fp,
    count(*) FILTER (NOT flagged AND fraud) AS fn,
    count(*) FILTER (NOT flagged AND NOT fraud) AS tn,
    (tp + tn) / count(*) AS accuracy
FROM verdicts
GROUP BY version, phase
