WITH recent AS (SELECT * FROM station_snapshots WHERE collected_at >= $as_of - INTERVAL 10 MINUTE)
SELECT 'bikes_exceed_capacity' AS check_name, count(*) AS row_count,
       if(count(*) > 0, 'warn', 'ok') AS status
FROM recent WHERE bikes_available > capacity
UNION ALL
SELECT 'recent_data_exists', count(*), if(count(*) = 0, 'warn', 'ok') FROM recent
