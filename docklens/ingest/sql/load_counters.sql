SELECT *, accepted - appended AS ignored
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS cycle_start,
           count(*) FILTER ($is_valid) AS accepted,
           count(*) FILTER (NOT $is_valid) AS rejected,
           count(DISTINCT arrival_no)
               FILTER (arrival_no IN (SELECT arrival_no FROM ($append_new_snapshots))) AS appended
    FROM station_readings
    GROUP BY cycle_start)
