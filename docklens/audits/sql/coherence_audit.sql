WITH checked AS (
    SELECT station_code, collected_at, unnest(map_entries(MAP {
        'bikes_exceed_capacity': bikes_available > capacity,
        'types_mismatch': mechanical_bikes + electric_bikes <> bikes_available,
        'slots_exceed_capacity': bikes_available + docks_available > capacity,
        'open_but_uninstalled': (is_renting OR is_returning) AND NOT is_installed,
        'reported_in_future': last_reported > collected_at,
        'missing_position': latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)
    })) AS fails
    FROM station_snapshots
)
SELECT date_trunc('day', collected_at) AS day_bucket, fails.key AS check_name,
       count(*) AS checked_rows, count(*) FILTER (fails.value) AS failed_rows,
       count(DISTINCT station_code) FILTER (fails.value) AS failed_stations,
       min(collected_at) FILTER (fails.value) AS first_failed_at
FROM checked
GROUP BY day_bucket, check_name
