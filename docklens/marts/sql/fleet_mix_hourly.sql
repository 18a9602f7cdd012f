SELECT date_trunc('hour', collected_at) AS heure,
       sum(mechanical_bikes)::BIGINT AS total_mecaniques_dispo,
       sum(electric_bikes)::BIGINT AS total_electriques_dispo,
       sum(mechanical_bikes + electric_bikes)::BIGINT AS total_velos_dispo,
       (2000 * total_electriques_dispo + total_velos_dispo) // nullif(2 * total_velos_dispo, 0) / 10
           AS pct_velos_electriques,
       count(*) FILTER (electric_bikes > 0 AND mechanical_bikes = 0) AS stations_elec_only
FROM station_snapshots
WHERE collected_at >= $as_of - INTERVAL 24 HOUR
GROUP BY heure
ORDER BY heure
