WITH reports AS (
    SELECT epoch_us(ts) AS us, coalesce(drift_type, 'unknown') AS drift_type, coalesce(feature, 'unknown') AS feature
    FROM drift_events
),
ticks AS (SELECT range((min(us) + 14999999) // 15000000 * 15000000, max(us) + 15000000, 15000000) FROM reports),
axis AS (SELECT *, unnest((FROM ticks)) AS t FROM (SELECT DISTINCT drift_type, feature FROM reports))
SELECT make_timestamptz(t) AS tick, a.drift_type, a.feature, count(us) AS n_events
FROM axis a
LEFT JOIN reports r ON r.drift_type = a.drift_type AND r.feature = a.feature AND us > t - 300000000 AND us <= t
GROUP BY ALL
