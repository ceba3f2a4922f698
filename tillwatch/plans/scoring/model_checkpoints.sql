WITH amounts AS (SELECT msg_id, ts, if(isfinite(amount), amount, 0) AS amount FROM enriched_features)
SELECT count(*) OVER so_far AS n_learned, msg_id, ts,
    avg(amount) OVER so_far AS amount_mean,
    var_pop(amount) OVER so_far * n_learned AS amount_m2
FROM amounts
WINDOW so_far AS (ORDER BY ts, msg_id)
QUALIFY n_learned % 1000 = 0 OR n_learned = count(*) OVER ()
