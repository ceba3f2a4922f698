SELECT to_timestamp(t) AS tick, severity, count(*) AS n_alerts, n_alerts / 300 AS alerts_per_s
FROM (SELECT severity, (epoch_us(ts) + 14999999) // 15000000 * 15 + unnest(range(0, 300, 15)) AS t FROM alerts)
WHERE severity IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
GROUP BY t, severity
