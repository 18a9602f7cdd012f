-- The measures of a group of snapshots. (2s + n) // 2n is s / n rounded half up.
(200 * sum(bikes_available) + count(*)) // (2 * count(*)) / 100 AS avg_bikes_available,
(200 * sum(mechanical_bikes) + count(*)) // (2 * count(*)) / 100 AS avg_mechanical_bikes,
(200 * sum(electric_bikes) + count(*)) // (2 * count(*)) / 100 AS avg_electric_bikes,
(200 * sum(docks_available) + count(*)) // (2 * count(*)) / 100 AS avg_docks_available,
(2 * sum($occupancy_units) + count(*) FILTER (capacity > 0))
    // nullif(2 * count(*) FILTER (capacity > 0), 0) / 10000 AS avg_occupancy_rate,
min(bikes_available) AS min_bikes_available,
max(bikes_available) AS max_bikes_available,
count(*) AS snapshot_count,
count(*) FILTER (docks_available = 0) AS saturated_count,
count(*) FILTER (bikes_available = 0) AS empty_count,
max(capacity) AS capacity
