SELECT hour_bucket, station_code, station_name, avg_bikes_available, avg_occupancy_rate,
       snapshot_count, saturated_count, empty_count
FROM (
    SELECT date_trunc('hour', collected_at) AS hour_bucket, station_code, station_name, $statistics
    FROM ($counted_readings)
    GROUP BY hour_bucket, station_code, station_name)
