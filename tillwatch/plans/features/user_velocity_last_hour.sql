WITH
-- include: payments
SELECT msg_id, user_id,
    count(*) OVER (PARTITION BY user_id ORDER BY us RANGE 3599999999 PRECEDING) AS n_last_hour,
    n_last_hour / 4 AS velocity_ratio,
    n_last_hour > 10 AS is_burst,
    coalesce(transactions_last_hour, 1) AS claimed
FROM payments
