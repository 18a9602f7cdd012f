WITH messages AS (
    SELECT DISTINCT msg_offset, reject_reason, station_code, collected_at, bikes_available,
           reject_reason IS NOT NULL OR capacity = 0 OR bikes_available > capacity AS was_held
    FROM ($checked_messages)
), loaded AS (
    SELECT station_code, collected_at, arg_min(bikes_available, msg_offset) AS bikes
    FROM messages WHERE NOT was_held GROUP BY ALL
), history AS (
    SELECT station_code, collected_at, bikes_available AS bikes FROM station_snapshots
    UNION ALL
    SELECT * FROM loaded ANTI JOIN station_snapshots USING (station_code, collected_at)
), latest AS (
    -- Nothing is strictly newer than a stored row without a time.
    SELECT station_code, max(coalesce(collected_at, 'infinity')) AS known_until
    FROM (SELECT station_code, collected_at FROM station_state
          UNION ALL SELECT station_code, collected_at FROM loaded)
    GROUP BY ALL
), passing AS (
    SELECT *, row_number() OVER by_offset = 1 AS is_first,
           first(bikes_available) OVER by_offset AS first_bikes,
           collected_at = max(collected_at) OVER (PARTITION BY station_code) AS is_newest
    FROM messages WHERE was_held AND reject_reason IS NULL
    WINDOW by_offset AS (PARTITION BY station_code, collected_at ORDER BY msg_offset)
)
SELECT msg_offset, if(is_first AND bikes IS NULL, 'appended', 'duplicate') AS outcome,
       reject_reason, station_code, collected_at, coalesce(bikes, first_bikes) AS stored_bikes,
       is_first AND is_newest AND (collected_at <= known_until) IS NOT TRUE AS became_latest
FROM passing
LEFT JOIN history USING (station_code, collected_at)
LEFT JOIN latest USING (station_code)
UNION ALL
SELECT msg_offset, 'rejected', reject_reason, NULL, NULL, NULL, false
FROM messages WHERE reject_reason IS NOT NULL
