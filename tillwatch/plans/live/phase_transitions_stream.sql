SELECT event_number, msg_id, ts, lag(phase, 1, 'normal') OVER (ORDER BY event_number) AS previous_phase, phase
FROM (SELECT *, row_number() OVER (ORDER BY arrived_at, msg_id) - 1 AS event_number FROM raw_transactions)
WHERE phase IN ('normal', 'drift', 'attack')
QUALIFY phase != previous_phase
