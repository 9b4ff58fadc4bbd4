-- Every row of the eight warehouse tables as JSON, with its key.
SELECT 'departments' AS table_name, department_id AS row_id, to_json(t) AS stored FROM departments t
UNION ALL SELECT 'doctors', doctor_id, to_json(t) FROM doctors t
UNION ALL SELECT 'patients', patient_id, to_json(t) FROM patients t
UNION ALL SELECT 'admissions', admission_id, to_json(t) FROM admissions t
UNION ALL SELECT 'diagnoses', diagnosis_id, to_json(t) FROM diagnoses t
UNION ALL SELECT 'medications', medication_id, to_json(t) FROM medications t
UNION ALL SELECT 'lab_results', lab_result_id, to_json(t) FROM lab_results t
UNION ALL SELECT 'etl_run_log', log_id, to_json(t) FROM etl_run_log t
