WITH changes AS (
    SELECT *, row_number() OVER series AS place, count(*) OVER (PARTITION BY station_code) AS size
    FROM station_snapshots
    WINDOW series AS (PARTITION BY station_code ORDER BY collected_at)
    QUALIFY (station_name, capacity, latitude, longitude)
        IS DISTINCT FROM lag((station_name, capacity, latitude, longitude)) OVER series
)
SELECT station_code, (row_number() OVER versions)::INT AS version_no,
       station_name, capacity, latitude, longitude,
       collected_at AS valid_from, lead(collected_at) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, size + 1) - place AS snapshots
FROM changes
WINDOW versions AS (PARTITION BY station_code ORDER BY collected_at)
