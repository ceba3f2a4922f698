-- Quantiles from "buckets": per series and tick t, the total n and the count c up to each finite bound b.
bucket_quantiles AS (
    SELECT series, to_timestamp(t) AS tick, n AS n_observed,
        coalesce(arg_min(a + (b - a) * (0.5e0 * n - d) / (c - d), b) FILTER (c >= 0.5e0 * n), max(b)) AS p50,
        coalesce(arg_min(a + (b - a) * (0.95e0 * n - d) / (c - d), b) FILTER (c >= 0.95e0 * n), max(b)) AS p95,
        coalesce(arg_min(a + (b - a) * (0.99e0 * n - d) / (c - d), b) FILTER (c >= 0.99e0 * n), max(b)) AS p99
    FROM (
        SELECT *, lag(b, 1, 0) OVER rising AS a, lag(c, 1, 0) OVER rising AS d
        FROM buckets
        WINDOW rising AS (PARTITION BY series, t ORDER BY b)
    )
    GROUP BY series, t, n
)
