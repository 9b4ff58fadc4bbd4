-- uses: white_space, load_patients
WITH candidates(source_patient_id, patient_id, link) AS (
    SELECT source_patient_id, patient_id, 'direct' FROM patients
    UNION ALL SELECT source_patient_id, patient_id, 'direct' FROM load_patients WHERE outcome = 'inserted'
    UNION ALL SELECT trim(dropped.patient_id, (FROM white_space)), survivor.patient_id, 'duplicate'
              FROM judged_patients dropped JOIN load_patients survivor ON survivor.raw_id = dropped.first_raw_id
              WHERE dropped.raw_id > dropped.first_raw_id AND survivor.patient_id IS NOT NULL
    UNION ALL SELECT trim(patient_id, (FROM white_space)), NULL, 'unresolved' FROM patients_raw
)
SELECT * FROM candidates
WHERE source_patient_id <> ''
QUALIFY row_number() OVER (PARTITION BY source_patient_id ORDER BY link, patient_id) = 1
