-- Every raw message with its payload as JSON, and why it is rejected, if it is.
objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS body
    FROM raw_messages
),
unreadable AS (
    SELECT *, list_filter(
        ['amount', 'ingestion_timestamp', 'transactions_last_hour', 'hour_of_day'],
        lambda field: json_type(body, field) != 'NULL'
            AND NOT coalesce(isfinite(try_cast(json_extract_string(body, field) AS DOUBLE)), false)
    )[1] AS first_unreadable
    FROM objects
),
checked_messages AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN coalesce(json_type(body, 'user_id'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_user'
        WHEN first_unreadable IS NOT NULL THEN 'bad_number'
    END AS reason
    FROM unreadable
)
