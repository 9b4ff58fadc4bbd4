WITH counts AS (
    SELECT 'patients' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM patients
    UNION ALL BY NAME
    SELECT 'admissions' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM admissions
)
SELECT table_name, column_name, null_count, row_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
