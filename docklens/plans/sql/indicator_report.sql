SELECT 1 AS indicator_no, 'network_overview' AS indicator_name, count(*) AS row_count
FROM ($network_overview)
UNION ALL SELECT 2, 'top_saturated_stations', count(*) FROM ($top_saturated_stations)
UNION ALL SELECT 3, 'top_empty_stations', count(*) FROM ($top_empty_stations)
UNION ALL SELECT 4, 'hourly_network_curve', count(*) FROM ($hourly_network_curve)
UNION ALL SELECT 5, 'fleet_mix_hourly', count(*) FROM ($fleet_mix_hourly)
UNION ALL SELECT 6, 'problem_stations', count(*) FROM ($problem_stations)
UNION ALL SELECT 7, 'daily_network_trend', count(*) FROM ($daily_network_trend)
UNION ALL SELECT 8, 'weekday_hour_heatmap', count(*) FROM ($weekday_hour_heatmap)
