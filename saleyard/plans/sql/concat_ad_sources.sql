-- uses: load_csv_batches, extract_ads
WITH combined AS (
    SELECT *, count(DISTINCT origin) OVER (PARTITION BY id) AS n_origins
    FROM (
        SELECT 'stored' AS origin, id, description, skills FROM scraped_ads
        UNION ALL SELECT 'csv', id, description, skills FROM load_csv_batches
        UNION ALL SELECT 'pages', id, description, skills FROM extract_ads
    )
)
SELECT
    origin,
    count(n_origins) AS n_rows,
    count(n_origins) - count(id) AS n_shell,
    count(DISTINCT id) AS n_ids,
    count(DISTINCT id) FILTER (n_origins = 1) AS n_only_here,
    count(*) FILTER (description <> '') AS n_described,
    coalesce(sum(len(skills)), 0)::BIGINT AS n_skill_items
FROM (SELECT unnest(['stored', 'csv', 'pages', 'all']) AS origin)
LEFT JOIN (SELECT * REPLACE (unnest([origin, 'all']) AS origin) FROM combined) USING (origin)
GROUP BY origin
