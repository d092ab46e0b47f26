-- uses: validate_requests
SELECT
    request_id,
    n AS scenario_no,
    CASE
        WHEN n = 0 THEN 'base' WHEN n <= 10 THEN 'age' WHEN n <= 13 THEN 'gender' ELSE 'height'
    END AS kind,
    breed,
    if(kind = 'age', 2 * n - 1, age) AS age,
    if(kind = 'height', floor(inches) + 2 * (n - 18), inches) AS inches,
    if(kind = 'gender', ['Gelding', 'Mare', 'Stallion'][n - 10], gender) AS gender,
    color
FROM (SELECT *, unnest(range(23))::INTEGER AS n FROM validate_requests WHERE status = 'ok')
