WITH hours AS (
    SELECT *, date_trunc('hour', collected_at) AS own_hour FROM station_snapshots
), windows AS (
    SELECT *, epoch_us(own_hour) + unnest(range(24)) * 3600000000 AS ending FROM hours
)
SELECT station_code, max(own_hour) AS hour_bucket, count(*) AS snapshots,
       count(DISTINCT own_hour)::INT AS hours_with_data, avg(bikes_available) AS mean_bikes,
       min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes,
       avg((bikes_available = 0)::INT) AS empty_share,
       avg((docks_available = 0)::INT) AS saturated_share
FROM windows
GROUP BY station_code, ending
HAVING epoch_us(hour_bucket) = ending
