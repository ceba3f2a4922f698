-- The transactions that name a user, with non-finite amounts as 0.
payments AS (
    SELECT * REPLACE (if(isfinite(amount), amount, 0) AS amount), epoch_us(ts) AS us
    FROM raw_transactions
    WHERE user_id IS NOT NULL
)
