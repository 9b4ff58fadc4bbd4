WITH gone AS (SELECT * FROM admissions WHERE discharge_date < DATE '2022-01-01'),
kept AS (SELECT * FROM admissions ANTI JOIN gone USING (admission_id)),
leavers AS (
    SELECT doctor_id, if(doctor_id IN (SELECT doctor_id FROM kept), 'blocked', 'deleted') AS fate
    FROM doctors
    WHERE NOT is_active
),
actions(table_name, row_id, action) AS (
    SELECT 'admissions', admission_id, 'deleted' FROM gone
    UNION ALL SELECT 'diagnoses', diagnosis_id, 'deleted' FROM diagnoses SEMI JOIN gone USING (admission_id)
    UNION ALL SELECT 'medications', medication_id, 'deleted' FROM medications SEMI JOIN gone USING (admission_id)
    UNION ALL SELECT 'lab_results', lab_result_id, 'deleted' FROM lab_results SEMI JOIN gone USING (admission_id)
    UNION ALL SELECT 'patients', patient_id, if(patient_id IN (SELECT patient_id FROM kept), 'blocked', 'deleted')
              FROM patients SEMI JOIN gone USING (patient_id)
    UNION ALL SELECT 'doctors', doctor_id, fate FROM leavers
    UNION ALL SELECT 'medications', medication_id, 'set_null' FROM medications ANTI JOIN gone USING (admission_id)
              WHERE prescribed_by IN (SELECT doctor_id FROM leavers WHERE fate = 'deleted')
)
SELECT table_name, row_id, action, count(*) AS row_count FROM actions GROUP BY ALL
