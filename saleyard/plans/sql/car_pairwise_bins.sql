WITH binned AS (
    SELECT
        *,
        min(v) OVER (PARTITION BY measure) AS lo,
        max(v) OVER (PARTITION BY measure) AS hi,
        if(hi = lo, 0, least(floor(10 * (v - lo) / (hi - lo)), 9))::INTEGER AS bin_no
    FROM (
        SELECT
            listing_id,
            coalesce(body_type, 'unknown') AS body_type,
            unnest([1, 2, 3]) AS measure_no,
            unnest(['odometer', 'model_year', 'price']) AS measure,
            unnest([odometer, model_year, price])::DOUBLE AS v
        FROM car_listings
        WHERE price IS NULL OR price <= 80000
    )
    WHERE v IS NOT NULL
)
SELECT
    body_type,
    x.measure AS x_name,
    y.measure AS y_name,
    x.bin_no AS x_bin,
    y.bin_no AS y_bin,
    count(*) AS n_listings
FROM binned x JOIN binned y USING (listing_id, body_type)
WHERE x.measure_no < y.measure_no
GROUP BY ALL
