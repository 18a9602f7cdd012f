WITH advancing AS (
    SELECT *, $status AS status
    FROM (SELECT DISTINCT * FROM station_readings WHERE $is_valid)
    QUALIFY (collected_at <= max(collected_at) OVER (
        PARTITION BY station_code ORDER BY arrival_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
)
SELECT arrival_no, station_code, collected_at,
       lag(collected_at) OVER arrivals AS previous_collected_at,
       lag(status) OVER arrivals AS old_status, status AS new_status
FROM advancing
WINDOW arrivals AS (PARTITION BY station_code ORDER BY arrival_no)
QUALIFY old_status <> new_status
