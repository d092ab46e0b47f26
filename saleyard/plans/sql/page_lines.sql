-- The trimmed lines of each cell, the birth date, and why a page can't be read if it can't.
-- uses: page_texts
SELECT
    *,
    CASE
        WHEN regexp_full_match(line[6][1], '[1-9][0-9]{3}') THEN try_strptime(line[6][1], '%Y')
        WHEN regexp_full_match(line[6][1], '[A-Za-z]{3} +[1-9][0-9]{3}') THEN
            try_strptime(line[6][1], '%b %Y')
    END AS born,
    CASE
        WHEN html IS NULL THEN 'no_html'
        WHEN n_tables < 4 THEN 'no_table'
        WHEN status IS NULL THEN 'no_status'
        WHEN len(cell) < 40 THEN 'short_table'
        WHEN len(line[2]) < 2 THEN 'bad_place'
        WHEN born IS NULL THEN 'bad_birth'
        WHEN len(line[10]) < 2 THEN 'bad_height'
    END AS reason
FROM (
    SELECT
        *,
        [
            [
                regexp_replace(replace(raw, chr(160), ''), '^[\s\v]+|[\s\v]+$', '', 'g')
                FOR raw IN string_split(cell_text, chr(10))
            ]
            FOR cell_text IN cell
        ] AS line
    FROM page_texts
)
