SELECT station_code, date_trunc('hour', collected_at) AS hour_bucket,
       sum(bikes_available) / count(*) AS mean_bikes
FROM station_snapshots
GROUP BY ALL
