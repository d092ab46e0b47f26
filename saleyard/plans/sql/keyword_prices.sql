-- uses: model_ads
WITH tested AS (
    SELECT price, logprice, keyword, contains(description, keyword) AS mentioned
    FROM (
        SELECT
            price, logprice, description,
            unnest(ARRAY(SELECT DISTINCT term FROM word_lists WHERE kind = 'keyword')) AS keyword
        FROM model_ads
    )
)
SELECT
    keyword,
    count(*) FILTER (mentioned) AS n_with,
    count(*) FILTER (NOT mentioned) AS n_without,
    avg(logprice) FILTER (mentioned) AS mean_logprice_with,
    avg(logprice) FILTER (NOT mentioned) AS mean_logprice_without,
    median(price::DOUBLE) FILTER (mentioned) AS median_price_with
FROM (SELECT DISTINCT term AS keyword FROM word_lists WHERE kind = 'keyword')
LEFT JOIN tested USING (keyword)
GROUP BY keyword
