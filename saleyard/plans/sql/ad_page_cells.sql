-- uses: page_texts
SELECT
    fetch_id,
    unnest([
        'place', 'breed', 'birth', 'gender', 'height', 'color', 'warmblood', 'temperament',
        'registered', 'forlease', 'forsale', 'price', 'skills', 'description'
    ]) AS field_name,
    unnest(list_select(cell, [2, 4, 6, 8, 10, 14, 20, 22, 26, 32, 34, 36, 38, 40])) AS cell_text,
    sold,
    soldhere
FROM page_texts
WHERE status IS NOT NULL AND len(cell) >= 40
