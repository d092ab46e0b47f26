-- uses: model_frame, split_ads, top_term_tfidf
WITH classed AS (
    SELECT id, len([bound FOR bound IN [2500, 5000, 10000, 25000] IF price >= bound]) AS price_class
    FROM model_frame JOIN split_ads USING (id)
    WHERE subset = 'train'
),
shares AS (
    SELECT price_class, count(*) / sum(count(*)) OVER () AS class_share FROM classed GROUP BY 1
),
observed AS (
    SELECT term, price_class, sum(weight) AS seen
    FROM top_term_tfidf JOIN classed USING (id)
    GROUP BY ALL
),
expected AS (
    SELECT term, price_class, total_weight, total_weight * class_share AS due
    FROM (
        SELECT *, unnest(range(5)) AS price_class
        FROM (SELECT term, sum(seen) AS total_weight FROM observed GROUP BY term)
    )
    JOIN shares USING (price_class)
)
SELECT
    *,
    (row_number() OVER (ORDER BY round(chi2, 6) DESC, term))::INTEGER AS pos,
    pos <= 10 AS selected
FROM (
    SELECT term, total_weight, sum(pow(coalesce(seen, 0) - due, 2) / due) AS chi2
    FROM expected LEFT JOIN observed USING (term, price_class)
    GROUP BY ALL
)
