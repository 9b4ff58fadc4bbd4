-- uses: stored_rows
WITH links(table_name, key_column, parent_table) AS (VALUES
    ('doctors', 'department_id', 'departments'),
    ('admissions', 'patient_id', 'patients'),
    ('admissions', 'doctor_id', 'doctors'),
    ('admissions', 'department_id', 'departments'),
    ('diagnoses', 'admission_id', 'admissions'),
    ('medications', 'admission_id', 'admissions'),
    ('medications', 'prescribed_by', 'doctors'),
    ('lab_results', 'admission_id', 'admissions')
),
pointers AS (
    SELECT table_name AS child_table, row_id AS child_id, key_column, (stored ->> key_column)::BIGINT AS missing_key,
           parent_table
    FROM stored_rows JOIN links USING (table_name)
)
SELECT child_table, key_column, missing_key, parent_table, count(*) AS orphan_rows, min(child_id) AS first_row_id
FROM pointers ANTI JOIN stored_rows ON table_name = parent_table AND row_id = missing_key
WHERE missing_key IS NOT NULL
GROUP BY ALL
