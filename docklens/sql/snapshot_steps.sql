-- Snapshots that follow their station's previous one, "earlier", within 30 minutes.
SELECT * FROM (
    SELECT *, lag(snapshot) OVER (PARTITION BY station_code ORDER BY collected_at) AS earlier
    FROM station_snapshots AS snapshot)
WHERE collected_at <= earlier.collected_at + INTERVAL 30 MINUTE
