WITH hours AS (
    SELECT station_code, if(isodow(local_time) >= 6, 'weekend', 'weekday') AS day_type,
           hour(local_time)::INT AS hour, sum(bikes_available) / count(*) AS bikes
    FROM (SELECT *, timezone('CET', collected_at) AS local_time FROM station_snapshots)
    GROUP BY ALL
)
SELECT station_code, day_type,
       first(hour ORDER BY bikes DESC, hour) AS fullest_hour, max(bikes) AS fullest_bikes,
       first(hour ORDER BY bikes, hour) AS emptiest_hour, min(bikes) AS emptiest_bikes,
       count(*)::INT AS hours_seen
FROM hours
GROUP BY ALL
