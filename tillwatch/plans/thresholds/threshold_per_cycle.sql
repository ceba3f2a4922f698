WITH RECURSIVE cycles AS (
    SELECT cycle_no, count(*) AS n_rows, max(ts) AS last_ts,
        list(if(isfinite(anomaly_score), anomaly_score, 0)) AS scores
    FROM (SELECT *, (row_number() OVER (ORDER BY ts, msg_id) - 1) // 100 AS cycle_no FROM anomaly_scores)
    GROUP BY cycle_no
),
steps AS (
    SELECT -1::BIGINT AS cycle_no, 70 AS pct, []::BIGINT[] AS flagged, 0::DOUBLE AS rate, 70 AS next_pct
    UNION ALL
    SELECT c.cycle_no, s.next_pct,
        list_append(s.flagged[-9:], len(list_filter(c.scores, lambda score: score > s.next_pct / 100))) AS counts,
        list_sum(counts) / (100 * (len(counts) - 1) + c.n_rows) AS share,
        CASE
            WHEN share > 0.05 THEN least(s.next_pct + 1, 95)
            WHEN share < 0.001 THEN greatest(s.next_pct - 1, 50)
            ELSE s.next_pct
        END
    FROM steps s JOIN cycles c ON c.cycle_no = s.cycle_no + 1
)
SELECT cycle_no, n_rows::INTEGER AS n_rows, last_ts, pct / 100 AS threshold_used, flagged[-1]::INTEGER AS n_flagged,
    rate AS rolling_rate, next_pct / 100 AS next_threshold
FROM steps JOIN cycles USING (cycle_no)
