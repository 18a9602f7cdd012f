WITH state AS (SELECT *, ($payload_fields) AS payload FROM station_state),
history AS (SELECT *, ($payload_fields) AS payload FROM ($newest_snapshots))
SELECT station_code, state.collected_at AS state_collected_at,
       history.collected_at AS history_collected_at,
       CASE WHEN state.station_code IS NULL THEN 'missing_in_state'
            WHEN history.station_code IS NULL THEN 'missing_in_history'
            WHEN state.collected_at IS NULL THEN 'undated'
            WHEN state.collected_at < history.collected_at THEN 'behind'
            WHEN state.collected_at > history.collected_at THEN 'ahead'
            WHEN state.payload IS DISTINCT FROM history.payload THEN 'differs'
            ELSE 'same'
       END AS verdict
FROM state FULL JOIN history USING (station_code)
