WITH days AS (
    SELECT *, if(isodow(day_bucket) >= 6, 'weekend', 'weekday') AS day_type FROM ($daily_means)
), norms AS (
    SELECT station_code, day_type, median(mean_bikes) AS usual_bikes,
           greatest(mad(mean_bikes), 1) AS spread
    FROM days GROUP BY ALL HAVING count(*) >= 5
)
SELECT station_code, day_bucket, day_type, mean_bikes, usual_bikes,
       (mean_bikes - usual_bikes) / spread AS score
FROM days JOIN norms USING (station_code, day_type)
WHERE round(abs(score), 10) > 5
