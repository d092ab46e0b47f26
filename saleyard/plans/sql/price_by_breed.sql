-- uses: cleaned_rows
SELECT
    breed,
    breed_group,
    count(*) AS n_rows,
    count(DISTINCT id) AS n_ads,
    min(price) AS min_price,
    max(price) AS max_price,
    avg(price) AS mean_price,
    median(price::DOUBLE) AS median_price,
    stddev_samp(price) AS stddev_price
FROM cleaned_rows
GROUP BY ALL
