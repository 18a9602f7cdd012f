WITH heard AS (
    SELECT station_code, max(received_at) AS last_heard_at, max(collected_at) AS newest_collected_at
    FROM station_readings WHERE $is_valid GROUP BY station_code
), clock AS (SELECT max(received_at) FROM station_readings)
SELECT station_code, last_heard_at,
       (epoch_us((FROM clock)) - epoch_us(last_heard_at)) / 1e6 AS silent_seconds,
       newest_collected_at
FROM heard
WHERE last_heard_at < (FROM clock) - INTERVAL 10 MINUTE
