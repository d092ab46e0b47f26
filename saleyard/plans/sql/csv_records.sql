-- Every record of every CSV file, as a map from header to text. Malformed records have no map.
WITH raw_records AS (
    SELECT file_name, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS raw
    FROM (
        SELECT file_name, regexp_extract_all(body, '("[^"]*"?|[^"\r\n])+') AS records FROM csv_files
    )
),
split_records AS (
    SELECT
        file_name,
        record_no,
        [
            replace(regexp_replace(field, '(?s)^"(.*?)"?$', '\1'), '""', '"')
            FOR field IN regexp_extract_all(',' || raw, ',(("[^"]*"?|[^",])*)', 1)
        ] AS fields
    FROM raw_records
)
SELECT
    file_name,
    record.record_no,
    CASE WHEN len(record.fields) = len(head.fields) THEN
        map(head.fields, [nullif(field, '') FOR field IN record.fields])
    END AS field
FROM split_records record JOIN split_records head USING (file_name)
WHERE record.record_no > 0 AND head.record_no = 0
