WITH file_lines AS (
    SELECT
        file_name,
        regexp_extract(
            file_name,
            '(?s)^(.*)BadIds([0-9]{1,18})To([0-9]{1,18})\.txt$',
            ['search_key', 'batch_from', 'batch_to']
        ) AS parts,
        generate_subscripts(string_split(body, chr(10)), 1) AS line_no,
        regexp_replace(unnest(string_split(body, chr(10))), '^[\s\v]+|[\s\v]+$', '', 'g') AS line
    FROM bad_id_files
)
SELECT
    file_name,
    line_no,
    nullif(parts.search_key, '') AS search_key,
    TRY_CAST(parts.batch_from AS BIGINT) AS batch_from,
    TRY_CAST(parts.batch_to AS BIGINT) AS batch_to,
    TRY_CAST(regexp_extract(line, '^[0-9]{1,18}$') AS BIGINT) AS ad_id,
    CASE WHEN ad_id IS NULL THEN line END AS reason
FROM file_lines
WHERE line <> ''
