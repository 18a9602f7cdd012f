-- Unweighted means, to one decimal, of the rounded means in a group of statistics rows.
(sum(round(avg_bikes_available * 100)::BIGINT) + 5 * count(*)) // (10 * count(*)) / 10 AS bikes,
(sum(round(avg_occupancy_rate * 10000)::BIGINT) + 5 * count(avg_occupancy_rate))
    // nullif(10 * count(avg_occupancy_rate), 0) / 10 AS occupancy_pct,
sum(saturated_count)::BIGINT AS saturated,
sum(empty_count)::BIGINT AS empty,
count(DISTINCT station_code) AS stations
