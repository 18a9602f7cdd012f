-- The first accepted message of each station and collection time.
SELECT $station_fields FROM ($checked_messages)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY station_code, collected_at ORDER BY msg_offset) = 1
