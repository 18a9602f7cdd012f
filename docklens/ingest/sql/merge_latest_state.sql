WITH candidates AS (
    SELECT * FROM station_readings
    WHERE $is_valid
    QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY collected_at DESC, arrival_no) = 1
), actions AS (
    SELECT station_code,
           CASE WHEN state.station_code IS NULL THEN 'inserted'
                WHEN candidates.collected_at > state.collected_at THEN 'updated'
                ELSE 'kept'
           END AS merge_action
    FROM station_state AS state FULL JOIN candidates USING (station_code)
)
SELECT $station_fields, merge_action
FROM candidates JOIN actions USING (station_code) WHERE merge_action <> 'kept'
UNION ALL
SELECT $station_fields, merge_action
FROM station_state JOIN actions USING (station_code) WHERE merge_action = 'kept'
