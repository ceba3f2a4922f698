WITH
-- include: payments
SELECT msg_id, user_id,
    count(*) OVER hour AS n_1h,
    avg(amount) OVER hour AS mean_1h,
    coalesce(stddev_samp(amount) OVER hour, 0) AS std_1h,
    (amount - mean_1h) / greatest(std_1h, 1) AS zscore_1h,
    count(*) OVER day AS n_24h,
    avg(amount) OVER day AS mean_24h,
    coalesce(stddev_samp(amount) OVER day, 0) AS std_24h,
    (amount - mean_24h) / greatest(std_24h, 1) AS zscore_24h
FROM payments
WINDOW hour AS (PARTITION BY user_id ORDER BY us RANGE 3599999999 PRECEDING),
    day AS (PARTITION BY user_id ORDER BY us RANGE 86399999999 PRECEDING)
