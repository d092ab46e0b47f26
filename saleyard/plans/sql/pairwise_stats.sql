-- uses: ad_measures
SELECT
    gender,
    x.column_name AS x_name,
    y.column_name AS y_name,
    count(*) AS n_ads,
    avg(x.v) AS mean_x,
    avg(y.v) AS mean_y,
    covar_samp(x.v, y.v) AS covariance,
    CASE WHEN min(x.v) < max(x.v) AND min(y.v) < max(y.v) THEN corr(x.v, y.v) END AS correlation
FROM ad_measures x JOIN ad_measures y USING (id, gender)
WHERE x.column_name < y.column_name AND y.column_name <> 'price'
GROUP BY ALL
