-- Per download: its number of tables, its status, and the cell texts of its fourth table.
WITH downloads AS (SELECT DISTINCT * FROM ad_pages),
pieces AS (
    SELECT fetch_id, generate_subscripts(found, 1) AS place, unnest(found) AS piece
    FROM (
        SELECT
            fetch_id,
            regexp_extract_all(
                regexp_replace(html, '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)', '', 'g'),
                '(?i)</?[a-z]([^>"'']|"[^"]*"|''[^'']*'')*>?|[^<]+|<'
            ) AS found
        FROM downloads
    )
),
tagged AS (
    SELECT
        fetch_id,
        place,
        lower(regexp_extract(piece, '(?is)^<(/?[a-z]+)\b.*>$', 1)) AS tag,
        regexp_matches(piece, '\s(?i:class)\s*=\s*(["'']([^"'']*\s)?)?navy[\s"''>]') AS is_status,
        if(regexp_matches(piece, '(?i)^</?[a-z]'), '', piece) AS content
    FROM pieces
),
nested AS (
    SELECT
        *,
        count(*) FILTER (tag = 'table') OVER so_far AS n_opened,
        n_opened - count(*) FILTER (tag = '/table') OVER so_far + (tag = '/table')::INTEGER AS depth
    FROM tagged
    WINDOW so_far AS (PARTITION BY fetch_id ORDER BY place)
),
-- A table or cell runs to the next tag of its kind at its depth, or to the end of the page.
spans AS (
    SELECT
        *,
        lead(place, 1, 1000000000) OVER (
            PARTITION BY fetch_id, depth, ltrim(tag, '/') ORDER BY place
        ) AS ends
    FROM nested
    WHERE ltrim(tag, '/') IN ('table', 'td')
),
cells AS (
    SELECT
        fetch_id, place, is_status,
        array_to_string([
            CASE
                WHEN part ILIKE '&#x%;' THEN chr(('0x' || part[4:-2])::INTEGER)
                WHEN part LIKE '&#%;' THEN chr(part[3:-2]::INTEGER)
                ELSE coalesce(entities[part], part)
            END
            FOR part IN regexp_extract_all(
                array_to_string(contents[place:ends], ''), '&#?[0-9A-Za-z]+;|[^&]+|&'
            )
        ] || [''], '') AS cell_text
    FROM spans
    JOIN (
        SELECT
            fetch_id,
            list(content ORDER BY place) AS contents,
            -- The named entities that the site uses.
            MAP {
                '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160),
                '&eacute;': 'é'
            } AS entities
        FROM tagged
        GROUP BY fetch_id
    ) USING (fetch_id)
    WHERE tag = 'td'
),
located AS (
    SELECT
        fetch_id,
        (list(cell_text ORDER BY cells.place) FILTER (cells.is_status))[1:2][-1] AS status,
        list(cell_text ORDER BY cells.place)
            FILTER (cells.place BETWEEN fourth.place AND fourth.ends) AS texts
    FROM cells
    LEFT JOIN (SELECT * FROM spans WHERE tag = 'table' AND n_opened = 4) fourth USING (fetch_id)
    GROUP BY fetch_id
)
SELECT
    downloads.*,
    coalesce(n_tables, 0) AS n_tables,
    status,
    contains(status, 'SOLD') OR contains(status, 'SALE PEND') AS sold,
    contains(status, 'SOLD HERE') AS soldhere,
    -- Without the cells in front, so that a field's position is its index.
    coalesce(texts[if(sold, 3, 2):], []) AS cell
FROM downloads
LEFT JOIN (SELECT fetch_id, max(n_opened) AS n_tables FROM nested GROUP BY 1) USING (fetch_id)
LEFT JOIN located USING (fetch_id)
