WITH days AS ($daily_means)
SELECT today.*, earlier.mean_bikes AS earlier_mean_bikes, earlier.empty_share AS earlier_empty_share,
       100 * (today.mean_bikes - earlier.mean_bikes) / nullif(earlier.mean_bikes, 0) AS change_pct
FROM days AS today
LEFT JOIN days AS earlier
  ON earlier.station_code = today.station_code
 AND earlier.day_bucket = today.day_bucket - INTERVAL 168 HOUR
