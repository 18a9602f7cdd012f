WITH counted AS ($counted_readings),
windows AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 5 MINUTE, min(collected_at)) - INTERVAL 5 MINUTE,
        max(collected_at), INTERVAL 5 MINUTE)) AS window_start
    FROM counted
)
SELECT window_start, count(collected_at) AS readings,
       count(*) FILTER (bikes_available > capacity) AS incoherent,
       if(incoherent > 0, 'warn', 'ok') AS coherence_status,
       if(readings = 0, 'warn', 'ok') AS freshness_status
FROM windows
LEFT JOIN counted
  ON collected_at >= window_start AND collected_at < window_start + INTERVAL 10 MINUTE
GROUP BY window_start
