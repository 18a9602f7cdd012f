SELECT date_trunc('hour', collected_at) AS hour_bucket, station_code, station_name, $statistics
FROM station_snapshots
GROUP BY hour_bucket, station_code, station_name
