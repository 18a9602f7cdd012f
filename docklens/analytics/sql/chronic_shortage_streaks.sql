WITH short_days AS (
    SELECT station_code, collected_at::DATE AS day, count(*) AS seen,
           count(*) FILTER (bikes_available = 0) AS empty
    FROM station_snapshots
    WHERE is_installed AND is_renting
    GROUP BY ALL
    HAVING 4 * empty >= seen
), first_days AS (
    SELECT station_code, day AS first_day FROM short_days
    EXCEPT
    SELECT station_code, day + 1 FROM short_days
)
SELECT short_days.station_code, first_day, max(day) AS last_day, count(*)::INT AS streak_days,
       sum(seen)::BIGINT AS snapshots, sum(empty)::BIGINT AS empty_snapshots
FROM short_days
ASOF JOIN first_days ON short_days.station_code = first_days.station_code AND day >= first_day
GROUP BY ALL
HAVING streak_days >= 3
