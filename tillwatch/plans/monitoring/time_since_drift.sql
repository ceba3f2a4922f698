WITH ticks AS (
    SELECT min(us) AS start,
        unnest(range((min(us) + 14999999) // 15000000 * 15000000, max(us) + 15000000, 15000000)) AS t
    FROM (SELECT epoch_us(ts) AS us FROM anomaly_scores)
)
SELECT make_timestamptz(t) AS tick, max(ts) AS last_drift_at,
    (t - coalesce(epoch_us(last_drift_at), start)) / 1e6 AS seconds_since_drift,
    CASE
        WHEN seconds_since_drift >= 600 THEN 'red'
        WHEN seconds_since_drift >= 300 THEN 'yellow'
        ELSE 'green'
    END AS colour
FROM ticks LEFT JOIN drift_events ON epoch_us(ts) <= t
GROUP BY t, start
