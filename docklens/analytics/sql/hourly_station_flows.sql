SELECT station_code, date_trunc('hour', collected_at) AS hour_bucket, count(*) AS step_count,
       sum(greatest(-change, 0))::BIGINT AS bikes_taken,
       sum(greatest(change, 0))::BIGINT AS bikes_returned,
       sum(change)::BIGINT AS net_change
FROM (SELECT *, bikes_available - earlier.bikes_available AS change FROM ($snapshot_steps))
GROUP BY ALL
