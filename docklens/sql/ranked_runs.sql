-- Ranks the table "seen", which holds each run's snapshots beside its computed_at.
SELECT * FROM (
    SELECT computed_at, station_code, station_name, avg_occupancy_rate, avg_bikes_available,
           saturated_count::INT AS saturation_minutes,
           empty_count::INT AS empty_minutes,
           rank() OVER (PARTITION BY computed_at ORDER BY occupancy DESC)::INT AS rank_saturation,
           rank() OVER (PARTITION BY computed_at ORDER BY bikes)::INT AS rank_availability
    FROM (
        SELECT computed_at, station_code, station_name, $statistics,
               sum($occupancy_units) / count(*) AS occupancy,
               sum(bikes_available) / count(*) AS bikes
        FROM seen
        WHERE capacity > 0
        GROUP BY computed_at, station_code, station_name))
QUALIFY row_number() OVER (
    PARTITION BY computed_at, station_code ORDER BY rank_saturation, station_name NULLS LAST) = 1
