WITH history AS (
    SELECT $station_fields FROM station_snapshots
    UNION ALL
    SELECT $station_fields FROM ($loaded_messages)
    ANTI JOIN station_snapshots USING (station_code, collected_at)
), seen AS (
    SELECT $as_of AS computed_at, * FROM history WHERE collected_at >= $as_of - INTERVAL 24 HOUR
), sizes AS (
    SELECT station_code, count(*) AS snapshots,
           count(DISTINCT (date_trunc('hour', collected_at), station_name)) AS hours,
           count(DISTINCT (collected_at::DATE, station_name)) AS days
    FROM history GROUP BY station_code
)
SELECT station_code, latest.collected_at AS latest_collected_at,
       coalesce(snapshots, 0) AS history_rows,
       coalesce(hours, 0) AS hourly_rows, coalesce(days, 0) AS daily_rows,
       history_rows AS hourly_snapshots, history_rows AS daily_snapshots,
       avg_occupancy_rate, rank_saturation, rank_availability
FROM ($consume_latest_state) AS latest
FULL JOIN sizes USING (station_code)
LEFT JOIN ($ranked_runs) USING (station_code)
