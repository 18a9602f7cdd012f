-- The first valid reading of each station and collection time.
SELECT * FROM station_readings
WHERE $is_valid
QUALIFY row_number() OVER (PARTITION BY station_code, collected_at ORDER BY arrival_no) = 1
