-- uses: baseline_estimates, model_frame
SELECT
    feature,
    feature_value,
    count(*) AS n_ads,
    median(rel_error) AS median_rel_error,
    count(*) FILTER (estimate > price) AS n_over
FROM (
    SELECT
        price, estimate, rel_error,
        unnest(['age', 'inches', 'gender', 'color', 'breed', 'breed_group']) AS feature,
        unnest([
            floor(age)::BIGINT::VARCHAR, floor(inches)::BIGINT::VARCHAR,
            gender, color, breed, breed_group
        ]) AS feature_value
    FROM baseline_estimates JOIN model_frame USING (id, price)
)
GROUP BY ALL
