-- uses: validate_requests, model_frame, encode_features
WITH coded AS (SELECT * FROM model_frame JOIN encode_features USING (id, age, inches, logprice))
SELECT
    request_id, age, gender_code, inches, color_code, breed_code,
    concat_ws(
        ',',
        CASE WHEN breed_code IS NULL THEN 'breed' END,
        CASE WHEN color_code IS NULL THEN 'color' END,
        CASE WHEN gender_code IS NULL THEN 'gender' END
    ) AS unseen
FROM validate_requests
LEFT JOIN (SELECT DISTINCT gender, gender_code FROM coded) USING (gender)
LEFT JOIN (SELECT DISTINCT color, color_code FROM coded) USING (color)
LEFT JOIN (SELECT DISTINCT breed, breed_code FROM coded) USING (breed)
WHERE status = 'ok'
