WITH delays AS (
    SELECT date_trunc('hour', collected_at) AS hour_bucket,
           (epoch_us(inserted_at) - epoch_us(collected_at)) / 1e6 AS seconds,
           inserted_at > min(inserted_at) OVER (PARTITION BY station_code ORDER BY collected_at DESC)
               AS was_overtaken
    FROM station_snapshots
)
SELECT hour_bucket, count(*) AS snapshots,
       list_sort(list(seconds))[(count(*) + 1) // 2] AS median_lag_seconds,
       list_sort(list(seconds))[(95 * count(*) + 99) // 100] AS p95_lag_seconds,
       max(seconds) AS max_lag_seconds, count(*) FILTER (seconds > 600) AS over_ten_minutes,
       count(*) FILTER (was_overtaken) AS out_of_order
FROM delays
GROUP BY hour_bucket
