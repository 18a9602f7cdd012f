WITH gaps AS (
    SELECT station_code,
           lag(collected_at) OVER (PARTITION BY station_code ORDER BY collected_at) AS gap_start,
           collected_at AS gap_end
    FROM station_snapshots
    QUALIFY gap_end > gap_start + INTERVAL 90 MINUTE
), blackouts AS (
    SELECT lag(collected_at) OVER (ORDER BY collected_at) AS began, collected_at AS ended
    FROM (SELECT DISTINCT collected_at FROM station_snapshots)
    QUALIFY ended > began + INTERVAL 30 MINUTE
)
SELECT station_code, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       coalesce(sum(epoch_us(ended) - epoch_us(began)), 0) / 1e6 AS blackout_seconds
FROM gaps LEFT JOIN blackouts ON began >= gap_start AND ended <= gap_end
GROUP BY station_code, gap_start, gap_end
