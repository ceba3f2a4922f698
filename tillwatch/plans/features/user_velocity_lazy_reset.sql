WITH RECURSIVE
-- include: payments,
resets AS (
    SELECT user_id, min(us) AS us FROM payments GROUP BY ALL
    UNION ALL
    SELECT user_id, min(p.us) FROM resets r JOIN payments p USING (user_id) WHERE p.us >= r.us + 60000000 GROUP BY ALL
)
SELECT p.msg_id, p.user_id, make_timestamptz(r.us) AS reset_at,
    row_number() OVER (PARTITION BY p.user_id, r.us ORDER BY p.us, p.msg_id) AS tx_count
FROM payments p ASOF JOIN resets r ON p.user_id = r.user_id AND p.us >= r.us
