-- uses: listed_ids
SELECT *, row_number() OVER (PARTITION BY search_key ORDER BY ad_id) AS pos
FROM (
    SELECT ad_id, min(search_key) AS search_key
    FROM listed_ids ANTI JOIN seen_ids USING (ad_id)
    GROUP BY ad_id
)
