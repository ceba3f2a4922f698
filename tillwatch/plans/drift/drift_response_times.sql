WITH
-- include: phase_changes,
stretches AS (
    SELECT msg_id, phase, ts AS started_at, lead(ts) OVER (ORDER BY event_number) AS ended_at,
        coalesce(ended_at, 'infinity') AS deadline
    FROM phase_changes
),
reported AS (
    SELECT s.*, count(d.ts) AS n_drift_events, min(d.ts) AS drift_at
    FROM stretches s LEFT JOIN drift_events d ON d.ts >= started_at AND d.ts < deadline
    GROUP BY ALL
),
triggered AS (
    SELECT *, (SELECT min(ts) FROM retraining_triggers WHERE ts >= drift_at AND ts < deadline) AS trigger_at
    FROM reported
),
promoted AS (
    SELECT *, (SELECT min(trained_at) FROM model_versions WHERE trained_at >= trigger_at AND trained_at < deadline)
        AS promoted_at
    FROM triggered
)
SELECT * EXCLUDE (deadline),
    (epoch_us(drift_at) - epoch_us(started_at)) / 1e6 AS detect_s,
    (epoch_us(promoted_at) - epoch_us(started_at)) / 1e6 AS recover_s
FROM promoted
