SELECT station_code, date_trunc('day', collected_at) AS day_bucket,
       sum(bikes_available) / count(*) AS mean_bikes,
       count(*) FILTER (bikes_available = 0) / count(*) AS empty_share
FROM station_snapshots
GROUP BY ALL
