-- uses: training_vocabulary
SELECT
    term,
    (row_number() OVER (ORDER BY n_occurrences DESC, term))::INTEGER AS pos,
    n_occurrences, n_ads, idf
FROM training_vocabulary
QUALIFY pos <= 20
