WITH RECURSIVE rates AS (
    SELECT model_version, coalesce(phase, 'unknown') AS phase, pct, count(*) AS n_rows,
        count(*) FILTER (anomaly_score > pct / 100) / n_rows AS rate,
        CASE WHEN rate > 0.05 THEN pct + 1 WHEN rate < 0.001 THEN pct - 1 END AS next_pct
    FROM (SELECT *, unnest(range(50, 96)) AS pct FROM scored_events)
    WHERE model_version IS NOT NULL AND isfinite(anomaly_score)
    GROUP BY 1, 2, 3
),
walk AS (
    SELECT *, [pct] AS visited FROM rates WHERE pct = 70
    UNION ALL
    SELECT r.*, list_append(w.visited, r.pct)
    FROM walk w JOIN rates r ON r.model_version = w.model_version AND r.phase = w.phase AND r.pct = w.next_pct
    WHERE NOT list_contains(w.visited, r.pct)
)
SELECT model_version, phase, n_rows, pct / 100 AS threshold, rate AS flagged_rate,
    (len(visited) - 1)::INTEGER AS n_moves,
    CASE WHEN next_pct IS NULL THEN 'in_band' WHEN next_pct BETWEEN 50 AND 95 THEN 'oscillates' ELSE 'at_limit' END
        AS outcome
FROM walk
QUALIFY n_moves = max(n_moves) OVER (PARTITION BY model_version, phase)
