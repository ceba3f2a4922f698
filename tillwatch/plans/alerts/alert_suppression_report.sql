WITH RECURSIVE clocked AS (SELECT *, epoch_us(ts) AS us FROM anomaly_scores),
-- include: triaged_anomalies
SELECT to_timestamp(us // 3600000000 * 3600) AS hour_start, severity, count(*) AS n_flagged,
    count(*) FILTER (fired) AS n_fired, count(*) FILTER (NOT fired) AS n_suppressed,
    count(DISTINCT alerted_user) AS n_users
FROM triaged_anomalies
GROUP BY ALL
