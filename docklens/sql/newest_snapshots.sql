SELECT * FROM station_snapshots
QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY collected_at DESC) = 1
