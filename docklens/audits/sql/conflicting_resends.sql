WITH sent AS (
    SELECT *, struct_pack($payload_fields) AS payload
    FROM (SELECT DISTINCT * FROM station_readings)
    WHERE station_code <> '' AND collected_at IS NOT NULL
), compared AS (
    SELECT *, first(payload) OVER (PARTITION BY station_code, collected_at ORDER BY arrival_no) AS kept
    FROM sent
), differences AS (
    SELECT *, [field FOR field IN json_keys(to_json(payload))
               IF (to_json(payload) ->> field) IS DISTINCT FROM (to_json(kept) ->> field)] AS fields
    FROM compared
)
SELECT station_code, collected_at, count(*) AS arrivals, count(DISTINCT payload) AS payloads,
       min(arrival_no) AS first_arrival_no,
       min(arrival_no) FILTER (payload IS DISTINCT FROM kept) AS first_conflict_no,
       array_to_string(list_sort(list_distinct(flatten(list(fields)))), ',') AS differing_fields
FROM differences
GROUP BY station_code, collected_at
HAVING payloads > 1
