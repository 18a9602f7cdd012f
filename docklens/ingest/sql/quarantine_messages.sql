SELECT DISTINCT msg_offset, msg_value, reject_reason
FROM ($checked_messages)
WHERE reject_reason IS NOT NULL
