-- uses: baseline_estimates
WITH folds AS (
    SELECT
        fold::VARCHAR AS fold,
        count(*) AS n_ads,
        median(abs_error) AS median_abs_error,
        median(rel_error) AS median_rel_error,
        sqrt(avg(abs_error * abs_error)) AS rmse,
        CASE WHEN min(price) < max(price) THEN
            1 - avg(pow(log10(estimate) - log10(price), 2)) / var_pop(log10(price))
        END AS r2,
        CASE WHEN min(price) < max(price) THEN regr_slope(estimate, price) END AS slope,
        CASE WHEN min(price) < max(price) THEN regr_intercept(estimate, price) END AS intercept,
        CASE WHEN min(price) < max(price) AND min(estimate) < max(estimate) THEN
            pow(corr(estimate, price), 2)
        END AS r_squared
    FROM baseline_estimates
    GROUP BY 1
)
SELECT * FROM folds
UNION ALL
SELECT 'mean', coalesce(sum(n_ads), 0)::BIGINT, avg(COLUMNS(* EXCLUDE (fold, n_ads))) FROM folds
