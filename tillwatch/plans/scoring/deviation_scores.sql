WITH amounts AS (SELECT msg_id, ts, if(isfinite(amount), amount, 0) AS amount FROM raw_transactions)
SELECT msg_id,
    count(*) OVER earlier AS n_prior,
    avg(amount) OVER earlier AS prior_mean,
    stddev_samp(amount) OVER earlier AS prior_std,
    if(prior_std > 0, least(1, abs(amount - prior_mean) / (10 * prior_std)), 0) AS deviation_score
FROM amounts
WINDOW earlier AS (ORDER BY ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
