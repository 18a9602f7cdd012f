SELECT date_trunc('hour', received_at) AS received_hour, reject_reason,
       count(DISTINCT msg_offset) AS messages, count(DISTINCT msg_key) AS message_keys,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM ($checked_messages)
WHERE reject_reason IS NOT NULL
GROUP BY received_hour, reject_reason
