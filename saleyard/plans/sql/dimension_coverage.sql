WITH mentions (id, kind, term) AS (
    SELECT id, 'breed', breed FROM scraped_ads
    UNION ALL SELECT id, 'color', color FROM scraped_ads
    UNION ALL SELECT id, 'gender', gender FROM scraped_ads
    UNION ALL SELECT id, 'skill', unnest(skills) FROM scraped_ads
),
used AS (
    SELECT kind, term, count(DISTINCT id) AS n
    FROM mentions
    WHERE id IS NOT NULL AND term IS NOT NULL
    GROUP BY ALL
),
lists (kind, term, listed) AS (
    SELECT 'breed', breed, true FROM breeds
    UNION SELECT kind, term, true FROM word_lists WHERE kind IN ('color', 'gender', 'skill')
)
SELECT
    kind,
    term,
    CASE WHEN n IS NULL THEN 'list_only' WHEN listed THEN 'both' ELSE 'data_only' END AS status,
    coalesce(n, 0) AS n_ads
FROM used FULL JOIN lists USING (kind, term)
