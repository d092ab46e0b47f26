-- What became of the records of each CSV file.
-- uses: csv_records, load_csv_batches
SELECT
    file_name,
    count(field) AS n_loaded,
    count(record_no) - count(field) AS n_malformed,
    count(field) - count(id) AS n_shell,
    count(*) FILTER (id >= 0 AND price > 0 AND age >= 0) AS n_usable,
    max(price) FILTER (id >= 0 AND price > 0 AND age >= 0) AS max_price
FROM csv_files
LEFT JOIN csv_records USING (file_name)
LEFT JOIN load_csv_batches USING (file_name, record_no)
GROUP BY file_name
