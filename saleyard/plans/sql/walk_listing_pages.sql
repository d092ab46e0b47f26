WITH RECURSIVE links AS (SELECT DISTINCT page_id, prev_page_id, search_key FROM listing_pages),
reached (page_id, first_page_id, page_no) AS (
    SELECT page_id, page_id, 1::BIGINT FROM links WHERE prev_page_id IS NULL
    UNION ALL
    SELECT links.page_id, first_page_id, page_no + 1
    FROM links JOIN reached ON links.prev_page_id = reached.page_id
)
SELECT
    page_id, search_key, first_page_id, page_no,
    page_id NOT IN (SELECT prev_page_id FROM links WHERE prev_page_id IS NOT NULL) AS is_last
FROM links LEFT JOIN reached USING (page_id)
