-- The numbers of the model ads, one row per ad and column.
-- uses: model_frame
SELECT
    id,
    gender,
    unnest(['age', 'inches', 'logprice', 'price']) AS column_name,
    unnest([age, inches, logprice, price::DOUBLE]) AS v
FROM model_frame
