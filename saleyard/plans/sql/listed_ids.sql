-- The distinct ad ids that the pages of each search list.
WITH inputs AS (
    SELECT
        search_key,
        unnest(regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)', '', 'g'),
            '(?i)<input\s([^>"'']|"[^"]*"|''[^'']*'')*>'
        )) AS tag
    FROM listing_pages
),
id_texts AS (
    SELECT
        search_key,
        trim(regexp_extract(tag, '(?i)\svalue\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"'' ') AS v
    FROM inputs
    WHERE trim(regexp_extract(tag, '(?i)\sname\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''')
        = 'form_horse_id'
)
SELECT DISTINCT TRY_CAST(v AS BIGINT) AS ad_id, search_key
FROM id_texts
WHERE regexp_full_match(v, '[0-9]{1,18}')
