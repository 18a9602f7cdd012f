SELECT count(*) AS total_stations,
       count(*) FILTER (status = 'en_service') AS stations_actives,
       count(*) FILTER (status = 'hors_service') AS stations_hors_service,
       count(*) FILTER (bikes_available = 0) AS stations_vides,
       count(*) FILTER (docks_available = 0) AS stations_saturees,
       sum(bikes_available)::BIGINT AS total_velos_disponibles,
       sum(mechanical_bikes)::BIGINT AS total_velosmeca,
       sum(electric_bikes)::BIGINT AS total_veloselec,
       sum(docks_available)::BIGINT AS total_bornes_libres,
       (sum(units) + 5 * count(units)) // nullif(10 * count(units), 0) / 10
           AS taux_occupation_moyen_pct
FROM (SELECT *, $status AS status, $occupancy_units AS units FROM ($newest_snapshots))
WHERE collected_at >= $as_of - INTERVAL 5 MINUTE
