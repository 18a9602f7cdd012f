SELECT station_code, station_name, avg_bikes_available AS velos_dispo_moyen,
       empty_minutes AS minutes_a_vide, rank_availability
FROM ($rank_stations)
ORDER BY rank_availability, station_code
LIMIT 10
