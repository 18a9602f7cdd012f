WITH numbered AS (
    SELECT *, max(collected_at) OVER (PARTITION BY station_code) AS newest_at,
           row_number() OVER (PARTITION BY station_code ORDER BY collected_at)
           - row_number() OVER (PARTITION BY station_code, last_reported ORDER BY collected_at) AS run
    FROM station_snapshots
    WHERE last_reported IS NOT NULL
)
SELECT station_code, min(collected_at) AS frozen_from, max(collected_at) AS frozen_until,
       last_reported, count(*) AS snapshots,
       count(DISTINCT (bikes_available, docks_available)) > 1 AS counts_changed,
       bool_or(collected_at = newest_at) AS still_frozen
FROM numbered
GROUP BY station_code, last_reported, run
HAVING frozen_until >= frozen_from + INTERVAL 6 HOUR
