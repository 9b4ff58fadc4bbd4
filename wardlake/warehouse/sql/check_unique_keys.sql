-- uses: stored_rows
WITH named AS (
    SELECT table_name, stored,
           unnest([json_keys(stored)[1]] || CASE table_name
               WHEN 'departments' THEN ['department_name']
               WHEN 'doctors' THEN ['email', 'source_doctor_id']
               WHEN 'patients' THEN ['source_patient_id']
               WHEN 'admissions' THEN ['source_admission_id']
               WHEN 'diagnoses' THEN ['admission_id|icd10_code']
               ELSE [] END) AS key_name
    FROM stored_rows
)
SELECT table_name, key_name,
       if(key_name = 'admission_id|icd10_code',
          (stored ->> 'admission_id') || '|' || (stored ->> 'icd10_code'),
          stored ->> key_name) AS key_value,
       count(*) AS row_count,
       count(DISTINCT stored) AS distinct_rows
FROM named
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
