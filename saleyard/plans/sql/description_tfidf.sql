-- uses: term_counts, training_vocabulary
SELECT id, term, subset, tf, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY id)) AS weight
FROM term_counts JOIN training_vocabulary USING (term)
