WITH known AS (
    SELECT run_at, station_code, max(collected_at) AS seen_at,
           arg_max(bikes_available, collected_at) AS bikes,
           arg_max(docks_available, collected_at) AS docks
    FROM (SELECT DISTINCT run_at FROM cycle_runs)
    LEFT JOIN station_snapshots ON inserted_at <= run_at
    GROUP BY ALL
)
SELECT run_at, count(station_code) AS known_stations,
       count(*) FILTER (seen_at >= run_at - INTERVAL 10 MINUTE) AS fresh_stations,
       count(*) FILTER (bikes = 0) AS empty_stations,
       count(*) FILTER (docks = 0) AS saturated_stations,
       coalesce(sum(bikes), 0)::BIGINT AS total_bikes, coalesce(sum(docks), 0)::BIGINT AS total_docks
FROM known
GROUP BY run_at
