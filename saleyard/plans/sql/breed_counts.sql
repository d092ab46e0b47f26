-- uses: first_versions
SELECT breed, count(*) AS n_ads, (row_number() OVER (ORDER BY count(*) DESC, breed))::INTEGER AS pos
FROM first_versions
GROUP BY breed
