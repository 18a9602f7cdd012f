WITH judged AS (
    SELECT station_code, collected_at, 'empty' AS kind, bikes_available = 0 AS is_short
    FROM station_snapshots
    UNION ALL
    SELECT station_code, collected_at, 'saturated', docks_available = 0 FROM station_snapshots
), marked AS (
    SELECT *, lead(collected_at) OVER series AS next_at,
           lag(is_short) OVER series
               AND collected_at <= lag(collected_at) OVER series + INTERVAL 30 MINUTE AS continues
    FROM judged
    WINDOW series AS (PARTITION BY station_code, kind ORDER BY collected_at)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY station_code, kind ORDER BY collected_at) AS episode
    FROM marked WHERE is_short
)
SELECT station_code, kind, min(collected_at) AS started_at, max(collected_at) AS last_seen_at,
       count(*) AS snapshots,
       last(if(next_at <= collected_at + INTERVAL 30 MINUTE, next_at, NULL) ORDER BY collected_at)
           AS recovered_at
FROM numbered
GROUP BY station_code, kind, episode
