WITH
-- include: history_features,
samples AS (
    SELECT t.msg_id, f.value
    FROM retraining_triggers t
    JOIN history h ON h.ts <= t.ts
    JOIN features f ON f.id = h.id AND f.feature = 'amount'
    QUALIFY row_number() OVER (PARTITION BY t.msg_id ORDER BY h.id) <= 50000
)
SELECT msg_id, count(value) AS n_samples,
    if(n_samples < 500, 'insufficient_data', 'trained') AS status,
    if(n_samples < 500, NULL, avg(value)) AS amount_mean,
    if(n_samples < 500, NULL, stddev_samp(value)) AS amount_std
FROM retraining_triggers LEFT JOIN samples USING (msg_id)
GROUP BY msg_id
