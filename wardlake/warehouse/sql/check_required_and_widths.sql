-- uses: stored_rows
WITH cells AS (
    SELECT table_name, row_id, unnest(json_keys(stored)) AS column_name,
           unnest(json_extract_string(stored, '$.*')) AS cell
    FROM stored_rows
),
widths AS (
    SELECT width, unnest(names) AS column_name
    FROM (VALUES
        (1, ['gender']),
        (5, ['blood_type']),
        (10, ['zip_code', 'primary_diagnosis_code', 'icd10_code', 'severity', 'status']),
        (20, ['phone', 'admission_type', 'diagnosis_type', 'run_stage']),
        (30, ['result_unit']),
        (50, ['first_name', 'last_name', 'state', 'insurance_id', 'department_type', 'discharge_disposition', 'dosage',
              'frequency']),
        (100, ['department_name', 'specialization', 'city', 'insurance_provider', 'test_name']),
        (150, ['email', 'medication_name']),
        (255, ['icd10_description', 'source_file'])
    ) AS t(width, names)
),
problems AS (
    SELECT table_name, row_id, column_name, 'too_long' AS problem
    FROM cells JOIN widths USING (column_name)
    WHERE length(cell) > width
    UNION ALL
    SELECT table_name, row_id, column_name, 'null'
    FROM cells
    WHERE cell IS NULL
      AND (table_name, column_name) <> ('patients', 'email')
      AND column_name NOT SIMILAR TO '(source|rows|insurance|discharge|result|reference)_.*'
      AND column_name NOT IN ('phone', 'blood_type', 'address', 'city', 'state', 'zip_code', 'days_to_readmission',
                              'severity', 'end_date', 'prescribed_by', 'error_message', 'duration_seconds')
)
SELECT *, count(*) AS violations FROM problems GROUP BY ALL
