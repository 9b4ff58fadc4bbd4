WITH sizes(table_name, stored, top_key, emptied) AS (
    SELECT 'departments', count(*), max(department_id), false FROM departments
    UNION ALL SELECT 'doctors', count(*), max(doctor_id), false FROM doctors
    UNION ALL SELECT 'patients', count(*), max(patient_id), true FROM patients
    UNION ALL SELECT 'admissions', count(*), max(admission_id), true FROM admissions
    UNION ALL SELECT 'diagnoses', count(*), max(diagnosis_id), true FROM diagnoses
    UNION ALL SELECT 'medications', count(*), max(medication_id), true FROM medications
    UNION ALL SELECT 'lab_results', count(*), max(lab_result_id), true FROM lab_results
    UNION ALL SELECT 'etl_run_log', count(*), max(log_id), false FROM etl_run_log
)
SELECT table_name, stored AS rows_before, if(emptied, 0, stored) AS rows_after,
       if(emptied, 1, coalesce(top_key, 0) + 1) AS next_key
FROM sizes
