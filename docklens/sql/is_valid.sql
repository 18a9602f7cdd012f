coalesce(
    length(station_code) BETWEEN 1 AND 10
    AND coalesce(length(station_name), 0) <= 200
    AND bikes_available BETWEEN 0 AND 32767
    AND mechanical_bikes BETWEEN 0 AND 32767
    AND electric_bikes BETWEEN 0 AND 32767
    AND docks_available BETWEEN 0 AND 32767
    AND capacity BETWEEN 0 AND 32767
    AND is_installed IS NOT NULL AND is_renting IS NOT NULL AND is_returning IS NOT NULL
    AND collected_at IS NOT NULL
    AND (capacity = 0 OR bikes_available < 10 * capacity::BIGINT),
    false)
