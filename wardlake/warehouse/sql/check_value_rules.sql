WITH checked(table_name, row_id, broken) AS (
    SELECT 'departments', department_id, [
        if(department_type NOT IN ('ICU', 'Emergency', 'General', 'Surgical', 'Cardiology', 'Neurology', 'Oncology',
                                   'Pediatrics', 'Orthopedics'), 'department_type', NULL),
        if(floor_number <= 0, 'floor_number', NULL),
        if(total_beds <= 0, 'total_beds', NULL)
    ] FROM departments
    UNION ALL SELECT 'doctors', doctor_id, [if(years_experience < 0, 'years_experience', NULL)] FROM doctors
    UNION ALL SELECT 'patients', patient_id, [
        if(gender NOT IN ('M', 'F', 'O'), 'gender', NULL),
        if(blood_type NOT SIMILAR TO '(A|B|AB|O)[+-]', 'blood_type', NULL),
        if(date_of_birth NOT BETWEEN DATE '1900-01-01' AND DATE '2024-06-30', 'date_of_birth', NULL)
    ] FROM patients
    UNION ALL SELECT 'admissions', admission_id, [
        if(admission_type NOT IN ('Emergency', 'Elective', 'Urgent', 'Newborn'), 'admission_type', NULL),
        if(discharge_disposition NOT IN ('Home', 'Transfer', 'AMA', 'Expired', 'Rehab', 'SNF'),
           'discharge_disposition', NULL),
        if(days_to_readmission < 0, 'days_to_readmission', NULL),
        if(discharge_date < admission_date, 'discharge_date', NULL),
        if(readmission_flag = (days_to_readmission IS NULL), 'readmission_flag', NULL)
    ] FROM admissions
    UNION ALL SELECT 'diagnoses', diagnosis_id, [
        if(diagnosis_type NOT IN ('Primary', 'Secondary', 'Comorbidity'), 'diagnosis_type', NULL),
        if(severity NOT IN ('Mild', 'Moderate', 'Severe', 'Critical'), 'severity', NULL)
    ] FROM diagnoses
    UNION ALL SELECT 'medications', medication_id, [if(end_date < start_date, 'end_date', NULL)] FROM medications
    UNION ALL SELECT 'lab_results', lab_result_id, [if(reference_min > reference_max, 'reference_min', NULL)]
              FROM lab_results
    UNION ALL SELECT 'etl_run_log', log_id, [
        if(run_stage NOT IN ('EXTRACT', 'TRANSFORM', 'LOAD', 'FULL'), 'run_stage', NULL),
        if(status NOT IN ('SUCCESS', 'FAILED', 'PARTIAL'), 'status', NULL)
    ] FROM etl_run_log
)
SELECT *, count(*) AS violations
FROM (SELECT table_name, row_id, unnest(broken) AS rule FROM checked)
WHERE rule IS NOT NULL
GROUP BY ALL
