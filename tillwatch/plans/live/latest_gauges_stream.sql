SELECT instance_name, metric, label_set,
    arg_max(s.reading, ts) FILTER (isfinite(s.reading)) AS reading,
    max(ts) FILTER (isfinite(s.reading)) AS read_at,
    arg_max(isfinite(s.reading) IS NOT TRUE, ts) AS is_stale
FROM metric_samples s
WHERE NOT ends_with(metric, '_total') AND NOT ends_with(metric, '_bucket')
GROUP BY instance_name, metric, label_set
