WITH
-- include: counter_steps,
observed AS (
    SELECT metric AS series, try_cast(label_set[4:] AS DOUBLE) AS b, step,
        first_tick + unnest(range(0, if(metric = 'retraining_duration_seconds_bucket', 600, 60), 15)) AS t
    FROM counter_steps
    WHERE ends_with(metric, '_bucket') AND starts_with(label_set, 'le=') AND (isfinite(b) OR label_set = 'le=+Inf')
),
counts AS (SELECT series, t, b, sum(step) AS c FROM observed GROUP BY ALL),
buckets AS (
    SELECT counts.*, total.c AS n
    FROM counts JOIN counts total USING (series, t)
    WHERE isfinite(counts.b) AND isinf(total.b) AND total.c > 0
),
-- include: bucket_quantiles
SELECT * RENAME (series AS metric) FROM bucket_quantiles
