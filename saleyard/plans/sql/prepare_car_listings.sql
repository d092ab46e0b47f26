SELECT
    listing_id,
    model_year,
    coalesce(cylinders, 4) AS cylinders,
    (dense_rank() OVER (ORDER BY coalesce(drive, 'fwd')) - 1)::INTEGER AS drive_code,
    (dense_rank() OVER (ORDER BY coalesce(extra, 'normal')) - 1)::INTEGER AS extra_code,
    (dense_rank() OVER (ORDER BY coalesce(fuel, 'gas')) - 1)::INTEGER AS fuel_code,
    CASE WHEN odometer IS NOT NULL THEN
        dense_rank() OVER (ORDER BY odometer NULLS LAST) - 1
    END AS odometer_code,
    CASE WHEN title_stat IS NOT NULL THEN
        (dense_rank() OVER (ORDER BY title_stat NULLS LAST) - 1)::INTEGER
    END AS title_stat_code,
    (dense_rank() OVER (ORDER BY coalesce(transmission, 'auto')) - 1)::INTEGER AS transmission_code,
    (dense_rank() OVER (ORDER BY coalesce(body_type, 'unknown')) - 1)::INTEGER AS body_type_code,
    price
FROM car_listings
