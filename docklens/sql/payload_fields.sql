station_name, bikes_available, mechanical_bikes, electric_bikes, docks_available, capacity,
is_installed, is_renting, is_returning, latitude, longitude, last_reported
