-- Counts and price levels per breed, every row number counting once.
-- uses: cleaned_rows
SELECT
    breed,
    breed_group,
    count(*) AS n_rows,
    min(price) AS min_price,
    max(price) AS max_price,
    avg(logprice) AS mean_logprice,
    make_timestamp(epoch_us(max(scraped_at))) AS last_scraped_at
FROM (SELECT DISTINCT row_no, breed, breed_group, price, logprice, scraped_at FROM cleaned_rows)
GROUP BY ALL
