-- uses: first_versions, model_ads
WITH in_band AS (SELECT * FROM first_versions WHERE age > 0 AND price BETWEEN 1000 AND 100000),
steps (step_no, step_name, n_rows) AS (
    SELECT 1, 'loaded', count(*) FROM scraped_ads
    UNION ALL SELECT 2, 'has_id', count(*) FROM scraped_ads WHERE id >= 0
    UNION ALL SELECT 3, 'has_price', count(*) FROM scraped_ads WHERE id >= 0 AND price > 0
    UNION ALL SELECT 4, 'has_age', count(*) FROM cleaned_rows
    UNION ALL SELECT 5, 'first_per_id', count(*) FROM first_versions
    UNION ALL SELECT 6, 'age_positive', count(*) FROM first_versions WHERE age > 0
    UNION ALL SELECT 7, 'price_band', count(*) FROM in_band
    UNION ALL SELECT 8, 'tall_enough', count(*) FROM in_band WHERE inches > 50
    UNION ALL SELECT 9, 'known_gender', count(*) FROM in_band WHERE inches > 50 AND gender <> ''
    UNION ALL SELECT 10, 'known_breed', count(*) FROM model_ads
)
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY step_no) - n_rows, 0) AS n_dropped FROM steps
