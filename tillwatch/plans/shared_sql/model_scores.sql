-- The scores that follow from "paths".
scores AS (
    SELECT *, 0.7::DOUBLE * tree_score + 0.3::DOUBLE * deviation_score AS anomaly_score
    FROM (
        SELECT p.id, p.version,
            1 - sum(p.mass * pow(2, p.depth)) / (25 * 250 * pow(2, 15)) AS tree_score,
            any_value(if(m.amount_std > 0, least(1, abs(f.value - m.amount_mean) / (10 * m.amount_std)), 0))
                AS deviation_score
        FROM paths p
        JOIN features f ON f.id = p.id AND f.feature = 'amount'
        JOIN models m ON m.version = p.version
        WHERE p.feature IS NULL
        GROUP BY ALL
    )
)
