WITH RECURSIVE arrivals AS (
    SELECT msg_id, user_id, epoch_us(arrived_at) AS us FROM raw_transactions WHERE user_id IS NOT NULL
),
resets AS (
    SELECT user_id, min(us) AS us FROM arrivals GROUP BY ALL
    UNION ALL
    SELECT user_id, min(a.us) FROM resets r JOIN arrivals a USING (user_id) WHERE a.us >= r.us + 60000000 GROUP BY ALL
)
SELECT a.msg_id, a.user_id, make_timestamptz(r.us) AS reset_at,
    row_number() OVER (PARTITION BY a.user_id, r.us ORDER BY a.us, a.msg_id) AS tx_count
FROM arrivals a ASOF JOIN resets r ON a.user_id = r.user_id AND a.us >= r.us
