-- uses: page_lines
WITH attempts AS (
    SELECT
        search_key,
        ad_id,
        bool_or(reason IS NULL) AS filled,
        arg_min(sold, fetch_id) FILTER (reason IS NULL) AS sold,
        (row_number() OVER (PARTITION BY search_key ORDER BY ad_id) - 1) // 1000 AS batch_no
    FROM page_lines
    GROUP BY search_key, ad_id
)
SELECT
    search_key,
    batch_no * 1000 AS batch_start,
    min(ad_id) AS first_id,
    max(ad_id) AS last_id,
    count(*) AS n_ids,
    count(*) FILTER (filled) AS n_ads,
    count(*) FILTER (NOT filled) AS n_bad,
    count(*) FILTER (sold) AS n_sold
FROM attempts
GROUP BY ALL
