-- "buckets": per stage and tick t, the n recent durations and the count c up to each finite bound b.
stages (stage, window_s, bounds) AS (
    VALUES ('infer', 60, [0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5]::DOUBLE[]),
        ('enrich', 60, [0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1]),
        ('retrain', 600, [5, 10, 30, 60, 120, 300, 600])
),
observed AS (
    SELECT stage, bounds, duration_s, (epoch_us(ts) + 14999999) // 15000000 * 15 + unnest(range(0, window_s, 15)) AS t
    FROM stage_timings JOIN stages USING (stage)
    WHERE isfinite(duration_s)
),
buckets AS (
    SELECT stage AS series, t, b, count(*) AS n, count(*) FILTER (duration_s <= b) AS c
    FROM (SELECT *, unnest(bounds) AS b FROM observed)
    GROUP BY ALL
)
