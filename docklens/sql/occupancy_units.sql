-- Occupancy in ten-thousandths. printf rounds a double by its exact binary value.
CASE WHEN capacity > 0
     THEN replace(printf('%.4f', coalesce(bikes_available, 0) / capacity), '.', '')::BIGINT
END
