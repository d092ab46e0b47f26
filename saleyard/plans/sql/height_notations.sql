-- uses: first_versions
SELECT
    regexp_replace(coalesce(height, ''), '[0-9]', '9', 'g') AS notation,
    count(*) AS n_ads,
    count(inches) AS n_readable,
    count(*) FILTER (inches > 50) AS n_tall_enough,
    min(inches) AS min_inches,
    max(inches) AS max_inches
FROM first_versions
GROUP BY 1
