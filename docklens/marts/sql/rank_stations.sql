WITH seen AS (
    SELECT $as_of AS computed_at, * FROM station_snapshots
    WHERE collected_at >= $as_of - INTERVAL 24 HOUR
)
$ranked_runs
