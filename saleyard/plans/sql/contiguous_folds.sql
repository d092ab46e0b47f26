-- uses: model_frame
SELECT
    id,
    row_number() OVER (ORDER BY row_no) - 1 AS pos,
    (ntile(3) OVER (ORDER BY row_no) - 1)::INTEGER AS fold
FROM model_frame
