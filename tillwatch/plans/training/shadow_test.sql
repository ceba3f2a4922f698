WITH RECURSIVE models AS (SELECT * FROM saved_models),
-- include: history_features,
pairs AS (SELECT id, unnest((SELECT list(version) FROM models)) AS version FROM history WHERE id <= 200),
-- include: tree_paths,
-- include: model_scores,
verdicts AS (
    SELECT s.version, (s.anomaly_score > 0.7)::INTEGER = coalesce(h.anomaly_label, 0) AS is_correct
    FROM scores s JOIN history h USING (id)
)
SELECT version, count(is_correct) AS n_rows, count(*) FILTER (is_correct) AS n_correct,
    n_correct / nullif(n_rows, 0) AS accuracy,
    n_correct >= first(n_correct) OVER (ORDER BY version DESC) AS would_promote
FROM models LEFT JOIN verdicts USING (version)
GROUP BY version
