WITH readings AS (
    SELECT feature, epoch_us(ts) // 60000000 AS minute_no, minute_no // 1440 AS day_no,
        if(isfinite(stated), stated, 0) AS x
    FROM (
        SELECT ts, unnest(['amount', 'amount_zscore', 'anomaly_score']) AS feature,
            unnest([amount, amount_zscore, anomaly_score]) AS stated
        FROM anomaly_scores
    )
),
splits AS (
    SELECT feature, minute_no, count(*) OVER earlier AS n0, count(*) OVER later AS n1,
        avg(x) OVER earlier AS mean_before, avg(x) OVER later AS mean_after,
        var_pop(x) OVER (PARTITION BY feature, day_no) AS v
    FROM readings
    WINDOW earlier AS (
            PARTITION BY feature, day_no ORDER BY minute_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        later AS (PARTITION BY feature, day_no ORDER BY minute_no DESC)
    QUALIFY row_number() OVER (PARTITION BY feature, minute_no) = 1 AND n0 >= 5 AND n1 >= 5
)
SELECT feature, to_timestamp(minute_no * 60) AS split_at, n0, n1, mean_before, mean_after,
    sqrt(2 * v * l / m) + 2 * l / (3 * m) AS epsilon,
    abs(mean_before - mean_after) > epsilon AS is_cut
FROM (SELECT *, 1 / (1 / n0 + 1 / n1) AS m, ln(2 * ln(n0 + n1) / 0.002) AS l FROM splits)
