SELECT msg_id, ts,
    (count(*) OVER recent)::INTEGER AS n_window,
    (count(*) FILTER (anomaly_label = 1) OVER recent)::INTEGER AS n_labelled,
    n_labelled / n_window AS label_rate
FROM raw_transactions
WINDOW recent AS (ORDER BY ts, msg_id ROWS 999 PRECEDING)
