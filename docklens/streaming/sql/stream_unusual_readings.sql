WITH usual AS (
    SELECT station_code, hour(collected_at) AS hour_of_day, avg(bikes_available) AS usual_bikes,
           greatest(stddev_pop(bikes_available), 1) AS spread
    FROM station_snapshots
    WHERE collected_at::DATE < ($as_of)::DATE - 1
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT arrival_no, station_code, collected_at, bikes_available, usual_bikes,
       (bikes_available - usual_bikes) / spread AS score
FROM (SELECT *, hour(collected_at) AS hour_of_day FROM ($counted_readings))
JOIN usual USING (station_code, hour_of_day)
WHERE abs(score) > 2.5 + 1e-9
