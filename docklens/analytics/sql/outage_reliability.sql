WITH switches AS (
    SELECT station_code, collected_at, is_installed
    FROM station_snapshots
    QUALIFY is_installed
        <> lag(is_installed, 1, true) OVER (PARTITION BY station_code ORDER BY collected_at)
), lengths AS (
    SELECT station_code, is_installed AS is_repair,
           (lead(epoch_us(collected_at)) OVER (PARTITION BY station_code ORDER BY collected_at)
               - epoch_us(collected_at)) / 1e6 AS seconds
    FROM switches
)
SELECT station_code, count(*) FILTER (NOT is_repair) AS outages, NOT is_installed AS down_now,
       avg(seconds) FILTER (NOT is_repair) AS mean_repair_seconds,
       max(seconds) FILTER (NOT is_repair) AS longest_repair_seconds,
       avg(seconds) FILTER (is_repair) AS mean_uptime_seconds
FROM ($newest_snapshots) LEFT JOIN lengths USING (station_code)
GROUP BY station_code, down_now
