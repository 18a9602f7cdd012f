SELECT day_bucket AS jour, bikes AS velos_dispo_moyen, occupancy_pct AS taux_occupation_pct,
       saturated AS total_mesures_saturees, empty AS total_mesures_vides,
       stations AS nb_stations_suivies
FROM (SELECT day_bucket, $network_means FROM ($refresh_daily_stats) GROUP BY day_bucket)
WHERE day_bucket::DATE >= ($as_of)::DATE - 7
ORDER BY jour
