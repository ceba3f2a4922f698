WITH
-- include: checked_messages
SELECT msg_id,
    if(json_type(body, 'event_id') = 'VARCHAR', body ->> 'event_id', NULL) AS event_id,
    (body ->> 'user_id')::BIGINT AS user_id,
    coalesce(make_timestamptz(round((body ->> 'ingestion_timestamp')::DOUBLE * 1e6)::BIGINT), arrived_at) AS ts,
    make_timestamp(epoch_us(ts))::DATE AS event_date,
    coalesce((body ->> 'amount')::DOUBLE, 0) AS amount,
    coalesce(trunc((body ->> 'hour_of_day')::DOUBLE), 0)::INTEGER AS hour_of_day,
    if(json_type(body, 'day_of_week') LIKE '%BIGINT', body ->> 'day_of_week', NULL)::INTEGER AS day_of_week,
    if(json_type(body, 'merchant_category') = 'VARCHAR', body ->> 'merchant_category', 'other') AS merchant_category,
    (body -> 'location_match')::VARCHAR IS DISTINCT FROM 'false' AS location_match,
    (body -> 'device_known')::VARCHAR IS DISTINCT FROM 'false' AS device_known,
    coalesce(trunc((body ->> 'transactions_last_hour')::DOUBLE), 1)::INTEGER AS transactions_last_hour,
    if(json_type(body, 'amount_vs_user_avg') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), body ->> 'amount_vs_user_avg', NULL)
        ::DOUBLE AS amount_vs_user_avg,
    if(json_type(body, 'phase') = 'VARCHAR', body ->> 'phase', NULL) AS phase,
    if(json_type(body, 'drift_injected') = 'BOOLEAN', body ->> 'drift_injected', NULL)::BOOLEAN AS drift_injected,
    if(json_type(body, 'anomaly_label') LIKE '%BIGINT', body ->> 'anomaly_label', NULL)::INTEGER AS anomaly_label
FROM checked_messages
WHERE reason IS NULL
