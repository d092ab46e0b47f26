WITH pairs AS (
    SELECT
        coalesce(body_type, 'unknown') AS body_type,
        unnest(['odometer', 'odometer', 'model_year']) AS x_name,
        unnest(['model_year', 'price', 'price']) AS y_name,
        unnest([odometer, odometer, model_year]) AS x,
        unnest([model_year, price, price]) AS y
    FROM car_listings
    WHERE price IS NULL OR price <= 80000
)
SELECT
    body_type, x_name, y_name,
    regr_count(y, x)::BIGINT AS n_listings,
    regr_avgx(y, x) AS mean_x,
    regr_avgy(y, x) AS mean_y,
    covar_samp(x, y) AS covariance,
    CASE
        WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
            AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
        THEN corr(x, y)
    END AS correlation
FROM pairs
GROUP BY ALL
