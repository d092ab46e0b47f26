-- uses: model_ads
WITH tested AS (
    SELECT price, skill, contains(skills, skill) AS flagged, list_has(skill_list, skill) AS whole
    FROM (
        SELECT
            price, skills, skill_list,
            unnest(ARRAY(SELECT DISTINCT term FROM word_lists WHERE kind = 'skill')) AS skill
        FROM model_ads
    )
)
SELECT
    skill,
    count(*) FILTER (flagged) AS n_flagged,
    count(*) FILTER (whole) AS n_exact,
    median(price::DOUBLE) FILTER (flagged) AS median_price_flagged,
    median(price::DOUBLE) FILTER (whole) AS median_price_exact
FROM (SELECT DISTINCT term AS skill FROM word_lists WHERE kind = 'skill')
LEFT JOIN tested USING (skill)
GROUP BY skill
