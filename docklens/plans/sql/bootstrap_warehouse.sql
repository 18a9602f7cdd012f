SELECT 'raw.station_snapshots' AS table_name, 0::BIGINT AS rows_when_new,
       count(*) AS rows_at_end, count(DISTINCT station_code) AS stations_at_end
FROM station_snapshots
UNION ALL
SELECT 'mart.station_latest', 0, count(*), count(DISTINCT station_code) FROM station_state
UNION ALL
SELECT unnest(['mart.hourly_station_stats', 'mart.daily_station_stats', 'mart.station_ranking']),
       0, 0, 0
