WITH events AS (
    SELECT station_code, collected_at,
           if(bikes_available > earlier.bikes_available, 'delivery', 'removal') AS kind,
           earlier.bikes_available AS bikes_before, bikes_available AS bikes_after
    FROM ($snapshot_steps)
    WHERE abs(bikes_available - earlier.bikes_available) >= 10
      AND bikes_available <= capacity AND earlier.bikes_available <= earlier.capacity
), shortages AS (
    SELECT station_code, 'delivery' AS kind, collected_at AS next_shortage_at
    FROM station_snapshots WHERE bikes_available = 0
    UNION ALL
    SELECT station_code, 'removal', collected_at FROM station_snapshots WHERE docks_available = 0
)
SELECT events.*, next_shortage_at
FROM events
ASOF LEFT JOIN shortages
  ON events.station_code = shortages.station_code AND events.kind = shortages.kind
 AND collected_at < next_shortage_at
