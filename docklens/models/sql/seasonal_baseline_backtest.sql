WITH hours AS (
    SELECT *, hour(hour_bucket) AS hour, isodow(hour_bucket) >= 6 AS is_weekend,
           hour_bucket::DATE < ($as_of)::DATE - 4 AS is_training
    FROM ($hourly_means)
), forecasts AS (
    SELECT station_code, hour, is_weekend, avg(mean_bikes) AS forecast
    FROM hours WHERE is_training GROUP BY ALL
)
SELECT station_code, count(*) AS test_hours, count(forecast) AS forecast_hours,
       avg(abs(mean_bikes - forecast)) AS mae, sqrt(avg(pow(mean_bikes - forecast, 2))) AS rmse
FROM hours LEFT JOIN forecasts USING (station_code, hour, is_weekend)
WHERE NOT is_training
GROUP BY station_code
