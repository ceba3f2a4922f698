WITH numbered AS (SELECT msg_id, row_number() OVER (ORDER BY ts, msg_id) - 1 AS event_number FROM raw_transactions)
SELECT msg_id, event_number,
    CASE
        WHEN event_number % 250000 < 100000 THEN 'normal'
        WHEN event_number % 250000 < 200000 THEN 'drift'
        ELSE 'attack'
    END AS phase,
    CASE phase WHEN 'normal' THEN 0 WHEN 'drift' THEN 1 ELSE 2 END AS phase_code,
    phase != 'normal' AS drift_injected,
    CASE WHEN event_number % 2500 < 1000 THEN 'normal' WHEN event_number % 2500 < 2000 THEN 'drift' ELSE 'attack' END
        AS short_phase
FROM numbered
