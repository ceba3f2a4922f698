-- The rows of "clocked" (scores with a time "us") that are flagged, graded, and whether each fires.
anomalies AS (
    SELECT *, coalesce(user_id, 0) AS alerted_user,
        CASE
            WHEN NOT isfinite(anomaly_score) THEN 'LOW'
            WHEN anomaly_score >= 0.95 THEN 'CRITICAL'
            WHEN anomaly_score >= 0.90 THEN 'HIGH'
            WHEN anomaly_score >= 0.80 THEN 'MEDIUM'
            ELSE 'LOW'
        END AS severity,
        CASE severity WHEN 'CRITICAL' THEN 60 WHEN 'HIGH' THEN 120 WHEN 'MEDIUM' THEN 300 ELSE 600 END AS quiet_s
    FROM clocked
    WHERE is_anomaly
),
firings AS (
    SELECT alerted_user, severity, min(us) AS us, arg_min(msg_id, (us, msg_id)) AS msg_id FROM anomalies GROUP BY ALL
    UNION ALL
    SELECT a.alerted_user, a.severity, min(a.us), arg_min(a.msg_id, (a.us, a.msg_id))
    FROM firings f JOIN anomalies a USING (alerted_user, severity)
    WHERE a.us >= f.us + a.quiet_s * 1000000
    GROUP BY ALL
),
triaged_anomalies AS (SELECT *, msg_id IN (SELECT msg_id FROM firings) AS fired FROM anomalies)
