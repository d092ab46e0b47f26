-- uses: extract_ads
WITH filled AS (
    SELECT src_id AS ad_id, arg_min(struct_pack(breed, price, height, age, sold), row_no) AS earlier
    FROM scraped_ads
    WHERE id IS NOT NULL
    GROUP BY 1
),
fetched AS (
    SELECT id AS ad_id, arg_min(struct_pack(breed, price, height, age, sold), fetch_id) AS later
    FROM extract_ads
    GROUP BY 1
)
SELECT
    ad_id,
    CASE
        WHEN earlier IS NOT NULL THEN if(later IS NULL, 'kept', 'ignored')
        WHEN later IS NULL THEN 'shell'
        ELSE if(asked, 'filled', 'inserted')
    END AS outcome,
    unnest(coalesce(earlier, later))
FROM (SELECT DISTINCT src_id AS ad_id, true AS asked FROM scraped_ads)
LEFT JOIN filled USING (ad_id)
FULL JOIN fetched USING (ad_id)
