SELECT
    ((contains(gender, 'Mare') OR contains(gender, 'Filly')) IS TRUE)::INTEGER AS is_female,
    count(*) AS n_rows,
    count(*) FILTER (price = 0) AS n_unpriced,
    avg(price) AS mean_price,
    median(price::DOUBLE) AS median_price,
    max(price) AS max_price
FROM scraped_ads
WHERE price >= 0
GROUP BY 1
