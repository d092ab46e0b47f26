-- uses: collect_new_ids, page_outcomes
SELECT
    ad_id, search_key, (pos - 1) // 1000 * 1000 AS batch_start,
    coalesce(outcome, 'no_page') AS outcome, fetch_id, breed, price, age, height, sold
FROM collect_new_ids
LEFT JOIN (
    SELECT * FROM page_outcomes
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY outcome <> 'ad', fetch_id) = 1
) USING (ad_id)
