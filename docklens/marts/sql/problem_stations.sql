WITH week AS (
    SELECT station_code, station_name, count(*) AS seen,
           count_if(NOT is_installed)::BIGINT AS down,
           count_if(bikes_available > capacity)::BIGINT AS overfull,
           min(collected_at) AS first_at, max(collected_at) AS last_at
    FROM station_snapshots
    WHERE collected_at >= $as_of - INTERVAL 168 HOUR
    GROUP BY ALL
)
SELECT station_code, station_name, seen AS total_snapshots, down AS snapshots_hors_service,
       overfull AS snapshots_incoherents,
       (2000 * down + seen) // (2 * seen) / 10 AS pct_hors_service,
       first_at AS premier_snapshot, last_at AS dernier_snapshot
FROM week
WHERE down > 0
ORDER BY pct_hors_service DESC, station_code, station_name NULLS LAST
LIMIT 20
