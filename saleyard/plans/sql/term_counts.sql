-- How often each word that is no stop word occurs in each model ad's description.
-- uses: model_ads, split_ads
SELECT id, term, subset, count(*) AS tf
FROM (
    SELECT id, subset, unnest(regexp_extract_all(description, '[\p{L}\p{N}_]{2,}')) AS term
    FROM model_ads JOIN split_ads USING (id)
)
WHERE term NOT IN (SELECT w.term FROM word_lists w WHERE kind = 'stop')
GROUP BY ALL
