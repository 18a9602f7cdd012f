WITH ranking AS ($ranking_history),
newest AS (SELECT max(run_at) FROM cycle_runs),
earlier AS (
    SELECT station_code, rank_saturation AS earlier_rank FROM ranking
    WHERE computed_at = (
        SELECT max(run_at) FROM cycle_runs WHERE run_at <= (FROM newest) - INTERVAL 1 HOUR)
)
SELECT computed_at, station_code, rank_saturation, earlier_rank,
       earlier_rank - rank_saturation AS places_gained
FROM ranking LEFT JOIN earlier USING (station_code)
WHERE computed_at = (FROM newest)
