WITH newest AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, collected_at) AS window_start
    FROM station_readings
    WHERE $is_valid
    QUALIFY row_number() OVER (
        PARTITION BY window_start, station_code ORDER BY collected_at DESC, arrival_no) = 1
)
SELECT window_start, count(*) AS stations,
       count(*) FILTER (NOT is_installed) AS out_of_service,
       count(*) FILTER (bikes_available = 0) AS empty_stations,
       count(*) FILTER (docks_available = 0) AS saturated_stations,
       sum(bikes_available)::BIGINT AS total_bikes,
       sum(electric_bikes)::BIGINT AS total_electric,
       sum(docks_available)::BIGINT AS total_docks
FROM newest
GROUP BY window_start
