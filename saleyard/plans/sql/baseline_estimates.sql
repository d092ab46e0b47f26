-- uses: model_frame, split_ads
WITH ads AS (SELECT * FROM model_frame JOIN split_ads USING (id)),
offered AS (SELECT breed, gender, price, unnest([(fold + 1) % 3, (fold + 2) % 3]) AS fold FROM ads),
near AS (
    SELECT breed, gender, fold, count(*) AS n, median(price::DOUBLE) AS m FROM offered GROUP BY ALL
),
wide AS (SELECT fold, count(*) AS n, median(price::DOUBLE) AS m FROM offered GROUP BY ALL)
SELECT
    id,
    fold,
    if(near.n IS NULL, 'all', 'breed_gender') AS basis,
    coalesce(near.n, wide.n) AS n_comparables,
    price,
    coalesce(near.m, wide.m) AS estimate,
    abs(estimate - price) AS abs_error,
    abs_error / price AS rel_error,
    if(estimate >= price, 'good', 'bad') AS verdict
FROM ads JOIN wide USING (fold) LEFT JOIN near USING (breed, gender, fold)
