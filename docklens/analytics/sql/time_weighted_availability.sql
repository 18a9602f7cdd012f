WITH held AS (
    SELECT *, lead(collected_at) OVER (PARTITION BY station_code ORDER BY collected_at) AS next_at
    FROM station_snapshots
    QUALIFY next_at IS NOT NULL
), days AS (
    SELECT *, date_trunc('day', collected_at) + to_hours(unnest([0, 24])) AS day_bucket FROM held
), spans AS (
    SELECT *, (epoch_us(least(next_at, collected_at + INTERVAL 30 MINUTE, day_bucket + INTERVAL 24 HOUR))
               - epoch_us(greatest(collected_at, day_bucket))) AS span
    FROM days
)
SELECT station_code, day_bucket, sum(span) / 1e6 AS covered_seconds,
       sum(if(bikes_available = 0, span, 0)) / 1e6 AS empty_seconds,
       sum(if(docks_available = 0, span, 0)) / 1e6 AS saturated_seconds,
       sum(if(is_installed, 0, span)) / 1e6 AS out_of_service_seconds,
       sum(span * bikes_available) / sum(span) AS mean_bikes
FROM spans
WHERE span > 0
GROUP BY station_code, day_bucket
