-- Every delivered message with its decoded fields and its reject_reason, if any.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM station_messages
), documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM texts
), typed AS (
    SELECT *, NOT coalesce(
        json_type(doc) = 'OBJECT'
        AND list_bool_and([coalesce(json_type(doc, member), 'NULL') IN ('NULL', 'VARCHAR')
            FOR member IN ['station_code', 'station_name', 'last_reported', 'collected_at']])
        AND list_bool_and([coalesce(json_type(doc, member), 'NULL') IN ('NULL', 'BOOLEAN')
            FOR member IN ['is_installed', 'is_renting', 'is_returning']])
        AND list_bool_and([
            coalesce(json_type(doc, member), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
            FOR member IN ['latitude', 'longitude']])
        AND list_bool_and([(doc ->> member) IS NULL
            OR (json_type(doc, member) LIKE '%BIGINT' AND try_cast(doc ->> member AS INT) IS NOT NULL)
            FOR member IN ['bikes_available', 'mechanical_bikes', 'electric_bikes',
                           'docks_available', 'capacity']]),
        false) AS is_malformed
    FROM documents
), sent AS (
    SELECT msg_offset, msg_key, msg_value, received_at, is_malformed,
           unnest(from_json(CASE WHEN NOT is_malformed THEN doc END, '{
               "station_code": "VARCHAR", "station_name": "VARCHAR", "bikes_available": "INT",
               "mechanical_bikes": "INT", "electric_bikes": "INT", "docks_available": "INT",
               "capacity": "INT", "is_installed": "BOOL", "is_renting": "BOOL",
               "is_returning": "BOOL", "latitude": "DOUBLE", "longitude": "DOUBLE",
               "last_reported": "VARCHAR", "collected_at": "VARCHAR"}'))
    FROM typed
), decoded AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(last_reported, $iso_pattern)
                    THEN try_cast(last_reported AS TIMESTAMPTZ) END AS last_reported,
               CASE WHEN regexp_full_match(collected_at, $iso_pattern)
                    THEN try_cast(collected_at AS TIMESTAMPTZ) END AS collected_at),
           sent.last_reported AS reported_text, sent.collected_at AS collected_text
    FROM sent
)
SELECT *, CASE
    WHEN is_malformed THEN 'malformed'
    WHEN coalesce(station_code, '') = '' THEN 'missing_station_code'
    WHEN capacity < 0 THEN 'negative_capacity'
    WHEN list_count([bikes_available, mechanical_bikes, electric_bikes, docks_available, capacity]) < 5
        OR list_count([is_installed, is_renting, is_returning]) < 3
        OR collected_text IS NULL THEN 'missing_required'
    WHEN least(bikes_available, mechanical_bikes, electric_bikes, docks_available) < 0
        OR greatest(bikes_available, mechanical_bikes, electric_bikes, docks_available, capacity) > 32767
        THEN 'count_out_of_range'
    WHEN length(station_code) > 10 OR length(station_name) > 200 THEN 'too_long'
    WHEN collected_at IS NULL OR (reported_text <> '' AND last_reported IS NULL) THEN 'bad_timestamp'
    WHEN capacity > 0 AND bikes_available >= 10 * capacity::BIGINT THEN 'occupancy_overflow'
    END AS reject_reason
FROM decoded
