-- uses: listed_ids
WITH fates AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY ad_id) > 1 AS is_shared,
        ad_id IN (SELECT s.ad_id FROM seen_ids s) AS is_seen,
        ad_id IN (SELECT id FROM scraped_ads WHERE id IS NOT NULL) AS is_stored,
        ad_id IN (SELECT p.ad_id FROM ad_pages p WHERE html IS NOT NULL) AS is_fetched
    FROM listed_ids
)
SELECT
    search_key,
    n_pages,
    count(ad_id) AS n_listed,
    count(*) FILTER (is_shared) AS n_shared,
    count(*) FILTER (is_seen) AS n_seen,
    count(*) FILTER (is_stored) AS n_stored,
    count(*) FILTER (is_fetched) AS n_fetched,
    count(*) FILTER (NOT is_stored AND NOT is_fetched) AS n_missing
FROM (SELECT search_key, count(DISTINCT page_id) AS n_pages FROM listing_pages GROUP BY 1)
LEFT JOIN fates USING (search_key)
GROUP BY ALL
