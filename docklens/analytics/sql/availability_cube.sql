SELECT date_trunc('day', collected_at) AS day_bucket, hour(collected_at)::INT AS hour_of_day,
       $status AS station_status, count(*) AS snapshots, count(DISTINCT station_code) AS stations,
       count(*) FILTER (bikes_available = 0) AS empty_count,
       count(*) FILTER (docks_available = 0) AS saturated_count,
       avg(bikes_available) AS mean_bikes
FROM station_snapshots
GROUP BY CUBE (day_bucket, hour_of_day, station_status)
HAVING snapshots > 0
