-- uses: csv_records
SELECT
    file_name,
    record_no,
    TRY_CAST(regexp_extract(field[''], '^[+-]?[0-9]+$') AS BIGINT) AS src_id,
    TRY_CAST(regexp_extract(field['id'], '^[+-]?[0-9]+$') AS BIGINT) AS id,
    field['breed'] AS breed,
    field['breedStr'] AS breed_str,
    TRY_CAST(regexp_extract(field['price'], '^[+-]?[0-9]+$') AS BIGINT) AS price,
    field['color'] AS color,
    field['location'] AS place,
    TRY_CAST(regexp_extract(field['age'], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE) AS age,
    field['zip'] AS zip,
    field['height'] AS height,
    TRY_CAST(regexp_extract(field['temp'], '^[+-]?[0-9]+$') AS INTEGER) AS temperament,
    truth[field['warmblood']] AS warmblood,
    truth[field['sold']] AS sold,
    truth[field['soldhere']] AS soldhere,
    field['gender'] AS gender,
    truth[field['forsale']] AS forsale,
    truth[field['forlease']] AS forlease,
    truth[field['registered']] AS registered,
    CASE WHEN regexp_full_match(field['skills'], printf('\[ *(%s( *, *%s)*)? *\]', item, item)) THEN
        [quoted[2:-2] FOR quoted IN regexp_extract_all(field['skills'], item)]
    END AS skills,
    field['desc'] AS description
FROM (
    SELECT *, MAP {'True': true, 'False': false} AS truth, '(''[^'']*''|"[^"]*")' AS item
    FROM csv_records
    WHERE field IS NOT NULL
)
