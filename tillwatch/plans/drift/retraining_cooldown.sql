WITH RECURSIVE reports AS (SELECT epoch_us(ts) AS us, coalesce(drift_type, 'unknown') AS kind FROM drift_events),
triggers AS (
    SELECT min(us) AS us FROM reports
    UNION ALL
    SELECT min(r.us) FROM triggers t JOIN reports r ON r.us >= t.us + 300000000 GROUP BY t.us
)
SELECT make_timestamptz(t.us) AS ts,
    arg_min(kind, (r.us, kind != 'data', kind)) AS reason,
    if(reason = 'concept', 'high', 'medium') AS urgency,
    count(*) - 1 AS n_suppressed
FROM triggers t JOIN reports r ON r.us >= t.us AND r.us < t.us + 300000000
GROUP BY t.us
