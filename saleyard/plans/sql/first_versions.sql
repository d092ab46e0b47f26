-- Each ad's first cleaned row.
-- uses: cleaned_rows
SELECT * FROM cleaned_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
