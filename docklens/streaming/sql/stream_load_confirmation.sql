SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS readings,
       count(*) FILTER (inserted_at <= received_at + INTERVAL 5 MINUTE) AS stored_in_time,
       count(*) FILTER (inserted_at > received_at + INTERVAL 5 MINUTE) AS stored_late,
       count(*) FILTER (inserted_at IS NULL) AS not_stored
FROM ($counted_readings)
LEFT JOIN station_snapshots USING (station_code, collected_at)
GROUP BY received_hour
