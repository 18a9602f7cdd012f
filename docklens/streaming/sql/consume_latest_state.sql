WITH winners AS (
    SELECT message.* FROM ($loaded_messages) AS message
    LEFT JOIN station_state AS state ON state.station_code = message.station_code
    WHERE state.station_code IS NULL OR message.collected_at > state.collected_at
    QUALIFY message.collected_at = max(message.collected_at) OVER (PARTITION BY message.station_code)
), latest AS (
    SELECT $station_fields FROM winners
    UNION ALL
    SELECT $station_fields FROM station_state ANTI JOIN winners USING (station_code)
)
SELECT * EXCLUDE (occupancy_rate) FROM (SELECT $snapshot_fields FROM latest)
