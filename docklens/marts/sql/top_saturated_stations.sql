SELECT station_code, station_name,
       round(avg_occupancy_rate * 10000) / 100 AS taux_occupation_moyen_pct,
       saturation_minutes AS minutes_en_saturation,
       (1000 * saturation_minutes::BIGINT + 720) // 1440 / 10 AS pct_temps_sature,
       rank_saturation
FROM ($rank_stations)
ORDER BY rank_saturation, station_code
LIMIT 10
