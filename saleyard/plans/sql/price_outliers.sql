-- uses: first_versions
SELECT id, row_no, breed, price, if(price > 100000, 'high', 'low') AS side
FROM first_versions
WHERE price NOT BETWEEN 1000 AND 100000
