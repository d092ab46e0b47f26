-- uses: cleaned_rows, model_frame
SELECT
    search_key,
    batch_id,
    count(DISTINCT row_no) AS n_rows,
    count(*) - count(DISTINCT row_no) AS n_repeats,
    count(DISTINCT row_no) FILTER (id IS NULL) AS n_shell,
    count(DISTINCT row_no) FILTER (row_no IN (SELECT row_no FROM cleaned_rows)) AS n_clean,
    count(DISTINCT row_no) FILTER (row_no IN (SELECT row_no FROM model_frame)) AS n_model,
    make_timestamp(epoch_us(min(scraped_at))) AS first_at,
    make_timestamp(epoch_us(max(scraped_at))) AS last_at,
    (epoch_us(max(scraped_at)) - epoch_us(min(scraped_at))) / 60e6 AS elapsed_minutes
FROM scraped_ads
GROUP BY search_key, batch_id
