WITH
-- include: payments,
counted AS (
    SELECT * FROM payments
    QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, msg_id) = 1
)
SELECT user_id, count(*) AS n_payments, avg(amount) AS avg_amount, min(ts) AS first_ts, max(ts) AS last_ts,
    arg_max(amount, (ts, msg_id)) AS last_amount
FROM counted
GROUP BY user_id
