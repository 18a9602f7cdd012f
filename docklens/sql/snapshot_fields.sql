station_code, station_name, bikes_available, mechanical_bikes, electric_bikes, docks_available,
capacity, is_installed, is_renting, is_returning, $occupancy_units / 10000 AS occupancy_rate,
$status AS station_status, latitude, longitude, last_reported, collected_at
