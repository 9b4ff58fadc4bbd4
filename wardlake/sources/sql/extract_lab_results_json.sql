-- DuckDB respells bare numbers such as 4.250, so that detail is left to the tests.
-- uses: white_space, json_arrays
WITH numbered AS (
    SELECT file_id, generate_subscripts(objects, 1) AS record_number, unnest(objects) AS item,
           (FROM white_space) AS blanks
    FROM json_arrays
),
records AS (
    SELECT file_id, record_number,
           map([lower(trim(name, blanks)) FOR name IN json_keys(item)], json_extract_string(item, '$.*')) AS record
    FROM numbered
)
SELECT file_id, record_number,
       record['admission_id'] AS admission_id, record['test_name'] AS test_name, record['test_date'] AS test_date,
       record['result_value'] AS result_value, record['result_unit'] AS result_unit,
       record['reference_range'] AS reference_range
FROM records
