-- The usable stored rows, normalized, with the raw columns that reports need.
SELECT
    row_no, batch_id, search_key, scraped_at, id, breed,
    coalesce(breed_group, 'Other') AS breed_group,
    price, log10(price) AS logprice, color, age, zip, height,
    CASE WHEN measured > 0 THEN measured END AS inches,
    temperament, warmblood, sold, soldhere,
    CASE
        WHEN gender IN ('Gelding', 'Mare', 'Stallion') THEN gender
        WHEN gender = 'Filly' THEN 'Mare'
        WHEN gender = 'Colt' THEN 'Stallion'
        ELSE ''
    END AS gender,
    forsale, forlease, registered,
    coalesce(skills, []) AS skill_list,
    coalesce(array_to_string(skills, ', '), '') AS skills,
    lower(coalesce(description, '')) AS description
FROM (
    SELECT
        * EXCLUDE (breed),
        CASE
            WHEN list_contains(listed, breed) THEN breed
            ELSE coalesce(list_filter(listed, lambda name: contains(breed_str, name))[1], 'Unknown')
        END AS breed,
        CASE
            WHEN contains(height, 'hh') THEN
                4 * TRY_CAST(regexp_extract(height, '^ *([+-]?[0-9]+) *\.', 1) AS DOUBLE)
                + TRY_CAST(regexp_extract(height, '^[^.]*\.([0-9])', 1) AS DOUBLE)
            WHEN contains(height, ' Inches') THEN TRY_CAST(regexp_extract(
                replace(height, ' Inches', ''), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1
            ) AS DOUBLE)
        END AS measured
    FROM (SELECT *, (SELECT list(b.breed ORDER BY pos) FROM breeds b) AS listed FROM scraped_ads)
    WHERE id >= 0 AND price > 0 AND age >= 0 AND isfinite(age)
)
LEFT JOIN breed_groups USING (breed)
