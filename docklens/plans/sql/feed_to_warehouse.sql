WITH history AS (
    SELECT * FROM ($feed_records)
    WHERE $is_valid
      AND (coalesce(last_reported, '') = ''
           OR (regexp_full_match(last_reported, $iso_pattern)
               AND try_cast(last_reported AS TIMESTAMPTZ) IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY station_code, collected_at ORDER BY page_id, place) = 1
)
SELECT hour_bucket, station_code, station_name, avg_bikes_available, avg_occupancy_rate,
       snapshot_count, saturated_count, empty_count, capacity
FROM (
    SELECT date_trunc('hour', collected_at) AS hour_bucket, station_code, station_name, $statistics
    FROM history
    GROUP BY hour_bucket, station_code, station_name)
