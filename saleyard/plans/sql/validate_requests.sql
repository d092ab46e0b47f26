WITH filled AS (
    SELECT DISTINCT
        request_id,
        coalesce(nullif(breed, ''), (SELECT arg_min(b.breed, pos) FROM breeds b)) AS breed,
        coalesce(nullif(age, ''), '10') AS age,
        coalesce(nullif(inches, ''), '66') AS inches,
        coalesce(nullif(gender, ''), 'Mare') AS gender,
        coalesce(
            nullif(color, ''), (SELECT arg_min(term, pos) FROM word_lists WHERE kind = 'color')
        ) AS color,
        coalesce(nullif(price, ''), '7000') AS price
    FROM price_requests
),
typed AS (
    SELECT
        request_id, breed, gender, color,
        TRY_CAST(regexp_extract(age, '^ *([0-9]{1,9}(\.[0-9]+)?) *$', 1) AS DOUBLE) AS age,
        TRY_CAST(regexp_extract(inches, '^ *([0-9]{1,9}(\.[0-9]+)?) *$', 1) AS DOUBLE) AS inches,
        TRY_CAST(regexp_extract(price, '^ *([0-9]{1,9}(\.[0-9]+)?) *$', 1) AS DOUBLE) AS price
    FROM filled
)
SELECT
    request_id,
    CASE
        WHEN age IS NULL OR age > 20 THEN 'bad_age'
        WHEN breed NOT IN (SELECT b.breed FROM breeds b) THEN 'bad_breed'
        WHEN inches IS NULL THEN 'bad_inches'
        WHEN gender NOT IN (SELECT term FROM word_lists WHERE kind = 'gender') THEN 'bad_gender'
        WHEN color NOT IN (SELECT term FROM word_lists WHERE kind = 'color') THEN 'bad_color'
        WHEN price IS NULL THEN 'bad_price'
        ELSE 'ok'
    END AS status,
    breed, age, inches, gender, color, price
FROM typed
