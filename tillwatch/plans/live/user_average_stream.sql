WITH
-- include: payments
SELECT msg_id, user_id, count(*) OVER earlier AS n_before, coalesce(avg(amount) OVER earlier, 150) AS user_avg,
    if(user_avg > 0, amount / user_avg, 1) AS amount_vs_user_avg
FROM payments
WINDOW earlier AS (PARTITION BY user_id ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
