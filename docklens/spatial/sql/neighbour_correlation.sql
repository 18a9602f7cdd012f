WITH placed AS ($placed_stations), series AS ($hourly_means),
pairs AS MATERIALIZED (
    SELECT a.station_code AS station_a, b.station_code AS station_b, $metres_from_a_to_b AS distance_m
    FROM placed AS a JOIN placed AS b ON a.station_code < b.station_code
    WHERE distance_m <= 500
)
SELECT station_a, station_b, distance_m, count(*) AS shared_hours,
       CASE WHEN count(DISTINCT a.mean_bikes) > 1 AND count(DISTINCT b.mean_bikes) > 1
            THEN corr(a.mean_bikes, b.mean_bikes) END AS correlation
FROM pairs
JOIN series AS a ON a.station_code = station_a
JOIN series AS b ON b.station_code = station_b AND b.hour_bucket = a.hour_bucket
GROUP BY station_a, station_b, distance_m
HAVING shared_hours >= 24
