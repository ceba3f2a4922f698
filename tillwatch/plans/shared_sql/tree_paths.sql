-- For each of the "pairs" of a row of "features" and one of the "models", every node that the row passes.
nodes AS (SELECT version, unnest(nodes, recursive := true) FROM models),
paths AS (
    SELECT p.id, n.* FROM pairs p JOIN nodes n ON n.version = p.version AND n.node = 1
    UNION ALL
    SELECT p.id, n.*
    FROM paths p
    JOIN features f USING (id, feature)
    JOIN nodes n ON n.version = p.version AND n.tree = p.tree AND n.node = 2 * p.node + if(f.value < p.split_at, 0, 1)
)
