-- The words of the training ads with their counts and idf.
-- uses: term_counts, split_ads
SELECT
    term,
    sum(tf)::BIGINT AS n_occurrences,
    count(*) AS n_ads,
    ln((SELECT 1 + count(*) FROM split_ads WHERE subset = 'train') / (1 + count(*))) + 1 AS idf
FROM term_counts
WHERE subset = 'train'
GROUP BY term
