WITH taken AS (
    SELECT date_trunc('day', collected_at) AS day_bucket,
           greatest(earlier.mechanical_bikes - mechanical_bikes, 0) AS mechanical,
           greatest(earlier.electric_bikes - electric_bikes, 0) AS electric,
           earlier.electric_bikes / (earlier.mechanical_bikes + earlier.electric_bikes) AS on_offer
    FROM ($snapshot_steps)
    WHERE earlier.is_installed AND earlier.is_renting
      AND earlier.mechanical_bikes > 0 AND earlier.electric_bikes > 0
)
SELECT day_bucket, sum(mechanical)::BIGINT AS mechanical_taken,
       sum(electric)::BIGINT AS electric_taken,
       sum((mechanical + electric) * on_offer) AS expected_electric,
       electric_taken / nullif(expected_electric, 0) AS preference
FROM taken
GROUP BY day_bucket
HAVING sum(mechanical + electric) > 0
