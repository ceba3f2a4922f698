SELECT msg_id, ts,
    if(
        count(*) OVER recent >= 100,
        100 * count(*) FILTER (isfinite(anomaly_score) AND anomaly_score > 0.7) OVER recent / count(*) OVER recent,
        NULL
    ) AS rate_percent,
    CASE WHEN rate_percent >= 15 THEN 'red' WHEN rate_percent >= 5 THEN 'yellow' WHEN rate_percent >= 0 THEN 'green' END
        AS colour
FROM anomaly_scores
WINDOW recent AS (ORDER BY ts, msg_id ROWS 999 PRECEDING)
