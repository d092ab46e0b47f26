-- uses: page_lines
SELECT
    fetch_id,
    ad_id AS id,
    coalesce(list_filter(
        [
            trim(replace(replace(raw, 'Related Searches by Breed', ''), ' Cross', ''), E' \t')
            FOR raw IN line[4]
        ],
        lambda name: length(name) > 5
    )[-1], '') AS breed,
    cell[4] AS breed_str,
    coalesce(TRY_CAST(
        regexp_extract(translate(line[36][1], '(),USD$', ''), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT
    ), 0) AS price,
    line[14][1] AS color,
    line[2][2] AS place,
    date_diff('day', born::DATE, make_timestamp(epoch_us(fetched_at))::DATE) / 365 AS age,
    string_split(line[2][2], ' ')[-1] AS zip,
    line[10][2] AS height,
    coalesce(TRY_CAST(regexp_extract(line[22][1], '^[+-]?[0-9]+$') AS INTEGER), 11) AS temperament,
    line[20][1] = 'Yes' AS warmblood,
    sold,
    soldhere,
    line[8][1] AS gender,
    line[34][1] <> 'No' AS forsale,
    line[32][1] = 'Yes' AS forlease,
    line[26][1] = 'Yes' AS registered,
    [skill FOR skill IN line[38] IF length(skill) > 3] AS skills,
    cell[40] AS description
FROM page_lines
WHERE reason IS NULL
