-- uses: ad_measures
WITH curves AS (
    SELECT
        gender,
        column_name,
        stddev_samp(v) * pow(count(*), -0.2) AS bandwidth,
        min(v) - 3 * bandwidth AS lo,
        max(v) + 3 * bandwidth AS hi
    FROM ad_measures
    WHERE column_name <> 'price'
    GROUP BY gender, column_name
    HAVING min(v) < max(v)
),
points AS (
    SELECT *, lo + grid_no * (hi - lo) / 99 AS x
    FROM (SELECT *, unnest(range(100))::INTEGER AS grid_no FROM curves)
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (
    SELECT
        gender, column_name, grid_no, x, bandwidth,
        avg(exp(-pow((x - v) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM points JOIN ad_measures USING (gender, column_name)
    GROUP BY ALL
)
