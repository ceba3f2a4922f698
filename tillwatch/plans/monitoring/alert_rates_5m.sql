WITH fired AS (SELECT epoch_us(ts) AS us, severity FROM alerts),
ticks AS (
    SELECT unnest(range((min(us) + 14999999) // 15000000 * 15000000, max(us) + 15000000, 15000000)) AS t
    FROM fired
),
axis AS (SELECT t, unnest(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL']) AS severity FROM ticks)
SELECT make_timestamptz(t) AS tick, a.severity, count(us) AS n_alerts, n_alerts / 300 AS alerts_per_s
FROM axis a LEFT JOIN fired f ON f.severity = a.severity AND us > t - 300000000 AND us <= t
GROUP BY t, a.severity
