WITH RECURSIVE models AS (SELECT * FROM saved_models ORDER BY version DESC LIMIT 1),
-- include: event_features,
pairs AS (SELECT msg_id AS id, unnest((SELECT list(version) FROM models)) AS version FROM enriched_features),
-- include: tree_paths,
days AS (SELECT msg_id AS id, make_timestamp(epoch_us(ts))::DATE AS event_date FROM enriched_features),
counted AS (SELECT event_date, tree, node, count(*) AS n FROM paths JOIN days USING (id) GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(DISTINCT event_date) FROM days)) AS event_date FROM nodes)
SELECT event_date, tree, node, depth, coalesce(n, 0) AS mass, grid.mass AS saved_mass
FROM grid LEFT JOIN counted USING (event_date, tree, node)
