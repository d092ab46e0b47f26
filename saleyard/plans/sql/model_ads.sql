-- The ads whose first version is plausible, with all cleaned columns.
-- uses: first_versions
SELECT * REPLACE (coalesce(color, '') AS color)
FROM first_versions
WHERE age > 0 AND price BETWEEN 1000 AND 100000 AND inches > 50
    AND gender <> '' AND breed <> 'Unknown'
