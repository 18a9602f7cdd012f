SELECT hour_bucket, hour(hour_bucket)::INT AS heure, bikes AS velos_dispo_moyen_reseau,
       occupancy_pct AS taux_occupation_pct, saturated AS nb_mesures_saturees,
       empty AS nb_mesures_vides, stations AS nb_stations_actives
FROM (SELECT hour_bucket, $network_means FROM ($refresh_hourly_stats) GROUP BY hour_bucket)
WHERE hour_bucket >= $as_of - INTERVAL 24 HOUR
ORDER BY hour_bucket
