-- uses: cleaned_rows
SELECT
    row_no, id, breed, breed_group, price, logprice, color, age, zip, inches, temperament,
    warmblood, sold, soldhere, gender, forsale, forlease, registered, skills, description,
    length(description)::INTEGER AS len_desc,
    list_filter(keywords, lambda term: contains(description, term)) AS keyword_hits,
    list_filter(skill_terms, lambda term: contains(skills, term)) AS skill_hits
FROM (
    SELECT
        *,
        ARRAY(SELECT DISTINCT term FROM word_lists WHERE kind = 'keyword' ORDER BY 1) AS keywords,
        ARRAY(SELECT DISTINCT term FROM word_lists WHERE kind = 'skill' ORDER BY 1) AS skill_terms
    FROM cleaned_rows
)
