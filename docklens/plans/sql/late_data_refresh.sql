WITH history AS (
    SELECT $station_fields, true AS is_old FROM station_snapshots
    UNION ALL
    SELECT $station_fields, false FROM ($append_new_snapshots)
)
SELECT date_trunc('day', collected_at) AS day_bucket, station_code, station_name,
       count(*) FILTER (is_old) AS snapshot_count_before,
       (200 * sum(bikes_available) FILTER (is_old) + snapshot_count_before)
           // nullif(2 * snapshot_count_before, 0) / 100 AS avg_bikes_before,
       count(*) AS snapshot_count,
       count(*) FILTER (bikes_available = 0) AS empty_count,
       (200 * sum(bikes_available) + count(*)) // (2 * count(*)) / 100 AS avg_bikes_available
FROM history
GROUP BY day_bucket, station_code, station_name
HAVING NOT bool_and(is_old)
