WITH
-- include: counter_steps,
counters AS (
    SELECT *, if(metric IN ('drift_events_total', 'alerts_fired_total'), 300, 60) AS window_s
    FROM counter_steps
    WHERE ends_with(metric, '_total')
)
SELECT metric, label_set, to_timestamp(t) AS tick, sum(step) AS increase, increase / window_s AS rate_per_s,
    count(*) FILTER (is_restart) AS n_restarts
FROM (SELECT *, first_tick + unnest(range(0, window_s, 15)) AS t FROM counters)
GROUP BY metric, label_set, t, window_s
