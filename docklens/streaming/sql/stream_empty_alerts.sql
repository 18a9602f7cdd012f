WITH marked AS (
    SELECT station_code, collected_at,
           collected_at > lag(collected_at) OVER (PARTITION BY station_code ORDER BY collected_at)
               + INTERVAL 30 MINUTE AS after_pause
    FROM ($counted_readings)
    WHERE is_installed AND is_renting AND bikes_available = 0
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY station_code ORDER BY collected_at) AS spell
    FROM marked
)
SELECT station_code, min(collected_at) AS started_at, max(collected_at) AS last_seen_at,
       count(*) AS empty_readings
FROM numbered
GROUP BY station_code, spell
HAVING last_seen_at >= started_at + INTERVAL 60 MINUTE
