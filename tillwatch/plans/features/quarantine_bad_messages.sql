WITH
-- include: checked_messages
SELECT msg_id, arrived_at, reason, if(reason = 'bad_user', 'user_id', first_unreadable) AS bad_field, payload
FROM checked_messages
WHERE reason IS NOT NULL
