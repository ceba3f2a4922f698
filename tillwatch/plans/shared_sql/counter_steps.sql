-- How much each finite reading but a series' first rose, and the first tick at or after it.
counter_steps AS (
    SELECT *, reading < previous AS is_restart, if(is_restart, reading, reading - previous) AS step,
        (epoch_us(ts) + 14999999) // 15000000 * 15 AS first_tick
    FROM (
        SELECT *, lag(reading) OVER (PARTITION BY instance_name, metric, label_set ORDER BY ts) AS previous
        FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading))
    )
    WHERE previous IS NOT NULL
)
