-- uses: cleaned_rows
SELECT
    id,
    count(*) AS n_versions,
    count(DISTINCT search_key) AS n_searches,
    arg_min(price, row_no) AS first_price,
    arg_max(price, row_no) AS last_price,
    min(price) AS min_price,
    count(*) FILTER (price <> price_before) AS n_price_changes,
    bool_or(sold) AND NOT arg_min(sold, row_no) AS sold_later
FROM (
    SELECT *, lag(price) OVER (PARTITION BY id ORDER BY row_no) AS price_before
    FROM (SELECT DISTINCT id, row_no, search_key, price, sold IS TRUE AS sold FROM cleaned_rows)
)
GROUP BY id
HAVING count(*) > 1
