-- uses: white_space, clean_admissions, patient_id_crosswalk
WITH stripped AS (
    SELECT raw_id,
           nullif(trim(admission_id, (FROM white_space)), '') AS stay,
           nullif(trim(patient_id, (FROM white_space)), '') AS person,
           nullif(trim(doctor_id, (FROM white_space)), '') AS doctor,
           nullif(trim(department, (FROM white_space)), '') AS ward,
           discharge_date - admission_date AS days,
           length(primary_diagnosis_code) > 10 OR greatest(days_to_readmission, days, 0) > 32767 AS too_large
    FROM clean_admissions
),
linked AS (
    SELECT *,
           (SELECT min(patient_id) FROM patient_id_crosswalk WHERE source_patient_id = person) AS person_key,
           (SELECT min(doctor_id) FROM doctors WHERE source_doctor_id = doctor) AS doctor_key,
           coalesce((SELECT min(department_id) FROM departments WHERE department_name = ward),
                    (SELECT min(department_id) FROM departments WHERE department_name = 'Unknown'),
                    (SELECT coalesce(max(department_id), 0) + 1 FROM departments)) AS ward_key,
           stay IS NULL OR too_large AS invalid
    FROM stripped
),
decided AS (
    SELECT *,
           CASE WHEN invalid THEN 'invalid'
                WHEN stay IN (SELECT source_admission_id FROM admissions) THEN 'exists'
                WHEN raw_id > min(raw_id) FILTER (fit) OVER (PARTITION BY stay) THEN 'exists'
                WHEN fit THEN 'inserted'
                ELSE 'orphan' END AS outcome
    FROM (SELECT *, NOT invalid AND person_key IS NOT NULL AND doctor_key IS NOT NULL AS fit FROM linked)
),
fresh AS (
    SELECT raw_id,
           (SELECT coalesce(max(a.admission_id), 0) FROM admissions a) + row_number() OVER (ORDER BY raw_id)
               AS admission_id,
           person_key AS patient_id, doctor_key AS doctor_id, ward_key AS department_id, days AS length_of_stay
    FROM decided
    WHERE outcome = 'inserted'
)
SELECT * FROM (SELECT raw_id, outcome FROM decided) LEFT JOIN fresh USING (raw_id)
