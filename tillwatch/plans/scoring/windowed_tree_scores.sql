WITH RECURSIVE models AS (SELECT * FROM saved_models ORDER BY version DESC LIMIT 1),
-- include: event_features,
pairs AS (SELECT msg_id AS id, unnest((SELECT list(version) FROM models)) AS version FROM enriched_features),
-- include: tree_paths,
windows AS (
    SELECT msg_id AS id, (row_number() OVER (ORDER BY ts, msg_id) - 1) // 250 AS window_no
    FROM enriched_features
),
visits AS (SELECT * FROM paths JOIN windows USING (id)),
counted AS (SELECT window_no + 1 AS window_no, tree, node, count(*) AS n FROM visits GROUP BY ALL),
stops AS (
    SELECT id, window_no, depth, if(window_no = 0, mass, coalesce(n, 0)) AS current_mass
    FROM visits LEFT JOIN counted USING (window_no, tree, node)
    WHERE current_mass <= 25 OR feature IS NULL
    QUALIFY depth = min(depth) OVER (PARTITION BY id, tree)
)
SELECT id AS msg_id, window_no, 1 - sum(current_mass * pow(2, depth)) / (25 * 250 * pow(2, 15)) AS tree_score
FROM stops
GROUP BY ALL
