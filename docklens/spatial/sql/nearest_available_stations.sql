WITH placed AS ($placed_stations),
needs AS (
    SELECT *, 'bike' AS need FROM placed WHERE bikes_available = 0
    UNION ALL
    SELECT *, 'dock' FROM placed WHERE docks_available = 0
), offers AS (
    SELECT *, 'bike' AS need, bikes_available AS available FROM placed WHERE is_renting
    UNION ALL
    SELECT *, 'dock', docks_available FROM placed WHERE is_returning
), choices AS (
    SELECT a.station_code, need, b.station_code AS alternative_code, available,
           $metres_from_a_to_b AS distance_m,
           row_number() OVER (
               PARTITION BY a.station_code, need ORDER BY distance_m, alternative_code) AS place
    FROM needs AS a JOIN offers AS b USING (need)
    WHERE b.is_installed AND available > 0 AND distance_m <= 1000
    QUALIFY place <= 3
)
SELECT station_code, need, coalesce(place, 0)::INT AS choice_no, alternative_code, distance_m, available
FROM needs LEFT JOIN choices USING (station_code, need)
