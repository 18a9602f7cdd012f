SELECT DISTINCT arrival_no, station_code, collected_at,
       $occupancy_units / 10000 AS occupancy_rate,
       $status AS station_status,
       (bikes_available = 0) IS TRUE AS is_empty,
       (docks_available = 0) IS TRUE AS is_saturated,
       (bikes_available > capacity) IS TRUE AS is_incoherent,
       (electric_bikes > 0 AND mechanical_bikes = 0) IS TRUE AS is_electric_only
FROM station_readings
