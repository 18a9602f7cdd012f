SELECT station_code, count(*) AS history_rows, sum(bikes_available)::BIGINT AS history_bikes,
       max(collected_at) AS latest_collected_at,
       arg_max(bikes_available, collected_at) AS latest_bikes
FROM ($loaded_messages)
GROUP BY station_code
