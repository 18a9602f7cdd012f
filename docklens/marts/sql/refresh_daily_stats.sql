SELECT * EXCLUDE (avg_docks_available)
FROM (
    SELECT date_trunc('day', collected_at) AS day_bucket, station_code, station_name, $statistics
    FROM station_snapshots
    GROUP BY day_bucket, station_code, station_name)
