WITH marks AS (
    SELECT station_code,
           unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, min(collected_at)),
                                  max(collected_at), INTERVAL 15 MINUTE)) AS slot_at
    FROM station_snapshots GROUP BY station_code
), sourced AS (
    SELECT source.*, slot_at, slot_at <= collected_at + INTERVAL 30 MINUTE AS is_recent
    FROM marks
    ASOF JOIN station_snapshots AS source
      ON marks.station_code = source.station_code AND slot_at >= collected_at
)
SELECT station_code, slot_at, collected_at AS source_at,
       if(is_recent, bikes_available, NULL) AS bikes_available,
       if(is_recent, electric_bikes, NULL) AS electric_bikes,
       if(is_recent, docks_available, NULL) AS docks_available
FROM sourced
