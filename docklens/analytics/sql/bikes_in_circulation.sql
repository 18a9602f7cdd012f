WITH station_hours AS (
    SELECT *, coalesce(mean_bikes - lag(mean_bikes) OVER own_day, 0) AS change
    FROM ($hourly_means)
    WINDOW own_day AS (PARTITION BY station_code, hour_bucket::DATE ORDER BY hour_bucket)
), hours AS (
    SELECT hour_bucket, count(*) AS stations, sum(mean_bikes) AS docked_bikes,
           sum(sum(change)) OVER (PARTITION BY hour_bucket::DATE ORDER BY hour_bucket) AS level
    FROM station_hours
    GROUP BY hour_bucket
)
SELECT hour_bucket, stations, docked_bikes,
       max(level) OVER (PARTITION BY hour_bucket::DATE) - level AS bikes_in_use
FROM hours
