WITH RECURSIVE short AS (
    SELECT * FROM (
        SELECT DISTINCT date_trunc('hour', collected_at) AS hour_bucket, station_code
        FROM station_snapshots WHERE is_installed AND bikes_available = 0)
    JOIN (SELECT station_code, latitude, longitude FROM ($placed_stations)) USING (station_code)
), links AS MATERIALIZED (
    SELECT hour_bucket, a.station_code AS member, b.station_code AS neighbour
    FROM short AS a JOIN short AS b USING (hour_bucket)
    WHERE $metres_from_a_to_b <= 500
), reachable AS (
    SELECT hour_bucket, station_code, station_code AS member FROM short
    UNION
    SELECT hour_bucket, station_code, neighbour FROM reachable JOIN links USING (hour_bucket, member)
)
SELECT hour_bucket, station_code, min(member) AS zone_code, count(*) AS zone_size
FROM reachable
GROUP BY hour_bucket, station_code
