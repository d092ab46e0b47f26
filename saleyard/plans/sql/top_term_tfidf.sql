-- uses: term_counts, top_terms
SELECT id, term, subset, tf, damped / sqrt(sum(damped * damped) OVER (PARTITION BY id)) AS weight
FROM (SELECT *, (1 + ln(tf)) * idf AS damped FROM term_counts JOIN top_terms USING (term))
