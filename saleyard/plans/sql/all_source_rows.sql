-- The raw rows of all three sources, with their place in the load order as row_no.
-- uses: load_csv_batches, extract_ads
SELECT *, dense_rank() OVER (ORDER BY turn, file_name, source_no) AS row_no
FROM (
    SELECT 1 AS turn, 'stored' AS origin, * RENAME (row_no AS source_no) FROM scraped_ads
    UNION ALL BY NAME
    SELECT
        2 AS turn, 'csv' AS origin, record_no AS source_no,
        loaded.* EXCLUDE (record_no, gender),
        CASE WHEN map_contains(field, 'gender') THEN gender ELSE 'Gelding' END AS gender
    FROM load_csv_batches loaded JOIN csv_records USING (file_name, record_no)
    UNION ALL BY NAME
    SELECT 3 AS turn, 'pages' AS origin, * RENAME (fetch_id AS source_no) FROM extract_ads
)
