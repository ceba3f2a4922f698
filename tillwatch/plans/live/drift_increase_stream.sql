SELECT to_timestamp(t) AS tick, coalesce(drift_type, 'unknown') AS drift_type, coalesce(feature, 'unknown') AS feature,
    count(*) AS n_events
FROM (SELECT *, (epoch_us(ts) + 14999999) // 15000000 * 15 + unnest(range(0, 300, 15)) AS t FROM drift_events)
GROUP BY 1, 2, 3
