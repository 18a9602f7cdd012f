WITH week AS (
    SELECT station_code,
           count(DISTINCT collected_at::DATE) FILTER (in_week) AS week_days,
           count(*) FILTER (in_week) AS week_snapshots,
           count(*) FILTER (in_week AND bikes_available = 0) AS week_empty,
           count(*) FILTER (in_week AND docks_available = 0) AS week_saturated
    FROM (SELECT *, collected_at::DATE >= ($as_of)::DATE - 7 AS in_week FROM station_snapshots)
    GROUP BY station_code
)
SELECT station_code, latest.station_name, station_status, bikes_available,
       collected_at AS last_seen_at, week_days, week_snapshots, week_empty, week_saturated,
       rank_saturation, rank_availability
FROM ($rebuild_marts) AS latest
JOIN week USING (station_code)
LEFT JOIN ($rank_stations) USING (station_code)
