-- uses: ad_measures
WITH binned AS (
    SELECT
        id,
        gender,
        column_name,
        min(v) OVER (PARTITION BY column_name) AS lo,
        max(v) OVER (PARTITION BY column_name) AS hi,
        if(hi = lo, 0, least(floor(10 * (v - lo) / (hi - lo)), 9))::INTEGER AS bin_no
    FROM ad_measures
    WHERE column_name <> 'price'
)
SELECT
    gender,
    x.column_name AS x_name,
    y.column_name AS y_name,
    x.bin_no AS x_bin,
    y.bin_no AS y_bin,
    count(*) AS n_ads
FROM binned x JOIN binned y USING (id, gender)
WHERE x.column_name < y.column_name
GROUP BY ALL
