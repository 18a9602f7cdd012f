SELECT rpad(day_name, 9, ' ') AS jour_semaine, num_jour, heure,
       occupancy_pct AS taux_occupation_pct, bikes AS velos_dispo_moyen
FROM (
    SELECT dayname(hour_bucket) AS day_name, dayofweek(hour_bucket)::INT AS num_jour,
           hour(hour_bucket)::INT AS heure, $network_means
    FROM ($refresh_hourly_stats)
    WHERE hour_bucket >= $as_of - INTERVAL 720 HOUR
    GROUP BY day_name, num_jour, heure)
ORDER BY num_jour, heure
