WITH last_of_hour AS (
    SELECT *, date_trunc('hour', collected_at) AS hour_bucket FROM station_snapshots
    QUALIFY collected_at = max(collected_at) OVER (PARTITION BY station_code, hour_bucket)
)
SELECT hour_bucket, floor(latitude * 100)::INT AS cell_row, floor(longitude * 100)::INT AS cell_col,
       count(*) AS stations, count(*) FILTER (bikes_available = 0) AS empty_stations,
       count(*) FILTER (docks_available = 0) AS saturated_stations,
       sum(bikes_available)::BIGINT AS total_bikes, sum(capacity)::BIGINT AS total_capacity,
       total_bikes / nullif(total_capacity, 0) AS fill
FROM last_of_hour
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
GROUP BY hour_bucket, cell_row, cell_col
