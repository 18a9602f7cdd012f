WITH keys AS (
    SELECT station_code, ('0x' || right(hex(encode(station_code)), 2))::INT % 4 AS partition_no,
           min(arrival_no) AS first_no,
           count(DISTINCT arrival_no) FILTER (NOT $is_valid) AS quarantined,
           count(DISTINCT collected_at) FILTER ($is_valid) AS history_rows,
           max(collected_at) FILTER ($is_valid) AS latest_collected_at
    FROM station_readings WHERE station_code <> '' GROUP BY station_code
), changes AS (
    SELECT station_code, count(*) AS events, max(arrival_no) AS last_no
    FROM ($stream_status_changes) GROUP BY ALL
), unusual AS (
    SELECT station_code, count(*) AS events, max(arrival_no) AS last_no
    FROM ($stream_unusual_readings) GROUP BY ALL
)
SELECT station_code, partition_no, quarantined, history_rows, latest_collected_at,
       coalesce(changes.events, 0) AS status_changes,
       changes.last_no - min(first_no) OVER (PARTITION BY partition_no) AS last_change_offset,
       coalesce(unusual.events, 0) AS unusual_readings,
       unusual.last_no - min(first_no) OVER (PARTITION BY partition_no) AS last_unusual_offset
FROM keys LEFT JOIN changes USING (station_code) LEFT JOIN unusual USING (station_code)
