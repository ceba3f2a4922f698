WITH
-- include: payments
SELECT p.msg_id, p.user_id,
    count(*) FILTER ((w.arrived_at, w.msg_id) <= (p.arrived_at, p.msg_id)) AS n_seen,
    count(*) AS n_full,
    avg(w.amount) FILTER ((w.arrived_at, w.msg_id) <= (p.arrived_at, p.msg_id)) AS mean_seen,
    avg(w.amount) AS mean_full,
    max(w.arrived_at) AS complete_at
FROM payments p JOIN payments w ON w.user_id = p.user_id AND w.us > p.us - 60000000 AND w.us <= p.us
GROUP BY p.msg_id, p.user_id
HAVING n_seen < n_full
