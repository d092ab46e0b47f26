WITH matched AS (
    SELECT DISTINCT
        row_no,
        id,
        coalesce(a.breed, '') AS raw_breed,
        (SELECT min(b.breed) FROM breeds b WHERE b.breed = a.breed) AS listed,
        (SELECT arg_min(b.breed, pos) FROM breeds b WHERE contains(a.breed_str, b.breed)) AS in_text
    FROM scraped_ads a
    WHERE id IS NOT NULL
)
SELECT
    raw_breed,
    coalesce(listed, in_text, 'Unknown') AS breed,
    CASE
        WHEN listed IS NOT NULL THEN 'listed'
        WHEN in_text IS NOT NULL THEN 'raw_text'
        ELSE 'unknown'
    END AS route,
    coalesce(g.breed_group, 'Other') AS breed_group,
    g.breed_group IS NOT NULL AS has_group,
    count(*) AS n_rows,
    count(DISTINCT id) AS n_ads
FROM matched LEFT JOIN breed_groups g ON g.breed = coalesce(listed, in_text, 'Unknown')
GROUP BY ALL
