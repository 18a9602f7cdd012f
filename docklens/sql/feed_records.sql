-- The normalised fields of every record that has a code.
WITH records AS (
    SELECT page_id, collected_at, unnest(results) AS record,
           generate_subscripts(results, 1) AS place
    FROM ($page_results)
), counted AS (
    SELECT *, [try_cast(trunc(try_cast(coalesce(nullif(record ->> member, ''), '0') AS DOUBLE)) AS INT)
        FOR member IN ['numbikesavailable', 'mechanical', 'ebike', 'numdocksavailable', 'capacity']
        ] AS counts
    FROM records
    WHERE json_type(record) = 'OBJECT' AND (record ->> 'stationcode') <> ''
)
SELECT page_id, place,
       record ->> 'stationcode' AS station_code,
       if(json_exists(record, 'name'), record ->> 'name', '') AS station_name,
       counts[1] AS bikes_available, counts[2] AS mechanical_bikes, counts[3] AS electric_bikes,
       counts[4] AS docks_available, counts[5] AS capacity,
       (record ->> 'is_installed') IS NOT DISTINCT FROM 'OUI' AS is_installed,
       (record ->> 'is_renting') IS NOT DISTINCT FROM 'OUI' AS is_renting,
       (record ->> 'is_returning') IS NOT DISTINCT FROM 'OUI' AS is_returning,
       try_cast(record -> 'coordonnees_geo' ->> 'lat' AS DOUBLE) AS latitude,
       try_cast(record -> 'coordonnees_geo' ->> 'lon' AS DOUBLE) AS longitude,
       if(json_exists(record, 'duedate'), record ->> 'duedate', '') AS last_reported,
       collected_at
FROM counted
