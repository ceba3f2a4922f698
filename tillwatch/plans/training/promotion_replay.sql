WITH RECURSIVE models AS (SELECT *, row_number() OVER (ORDER BY version) AS turn FROM saved_models),
samples AS (
    SELECT m.turn, e.msg_id AS id, coalesce(e.anomaly_label, 0) AS fraud
    FROM models m JOIN enriched_features e ON e.ts <= m.saved_at
    QUALIFY row_number() OVER (PARTITION BY m.turn ORDER BY e.ts DESC, e.msg_id DESC) <= 200
        AND count(*) OVER (PARTITION BY m.turn) >= 500
),
-- include: event_features,
pairs AS (SELECT DISTINCT id, unnest((SELECT list(version) FROM models)) AS version FROM samples),
-- include: tree_paths,
-- include: model_scores,
results AS (
    SELECT turn, version, (count(*) FILTER ((anomaly_score > 0.7)::INTEGER = fraud))::INTEGER AS n_correct
    FROM samples JOIN scores USING (id)
    GROUP BY ALL
),
contests AS (
    SELECT turn, version, NULL::BIGINT AS champion_version, NULL::INTEGER AS old_correct, NULL::INTEGER AS new_correct,
        version AS winner
    FROM models
    WHERE turn = 1
    UNION ALL
    SELECT m.turn, m.version, c.winner, champion.n_correct, challenger.n_correct,
        if(challenger.n_correct >= champion.n_correct, m.version, c.winner)
    FROM contests c
    JOIN models m ON m.turn = c.turn + 1
    LEFT JOIN results champion ON champion.turn = m.turn AND champion.version = c.winner
    LEFT JOIN results challenger ON challenger.turn = m.turn AND challenger.version = m.version
)
SELECT version, champion_version, old_correct, new_correct,
    CASE
        WHEN new_correct IS NULL THEN 'insufficient_data'
        WHEN winner = version THEN 'promoted'
        ELSE 'lower_precision'
    END AS status
FROM contests
WHERE turn > 1
