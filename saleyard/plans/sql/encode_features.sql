-- uses: model_frame
SELECT
    id,
    age,
    (dense_rank() OVER (ORDER BY gender) - 1)::INTEGER AS gender_code,
    inches,
    (dense_rank() OVER (ORDER BY color) - 1)::INTEGER AS color_code,
    (dense_rank() OVER (ORDER BY breed) - 1)::INTEGER AS breed_code,
    logprice
FROM model_frame
