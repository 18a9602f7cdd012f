WITH seen AS (
    SELECT * FROM (SELECT DISTINCT run_at AS computed_at FROM cycle_runs)
    JOIN station_snapshots
      ON inserted_at <= computed_at AND collected_at >= computed_at - INTERVAL 24 HOUR
)
$ranked_runs
