-- uses: white_space, clean_patients
WITH checked AS (
    SELECT raw_id, source_id,
           (SELECT min(p.patient_id) FROM patients p WHERE p.source_patient_id = source_id) AS stored_id,
           (coalesce(source_id, '') = '' OR first_name IS NULL OR last_name IS NULL
            OR date_of_birth NOT BETWEEN DATE '1900-01-01' AND DATE '2024-06-30'
            OR length(zip_code) > 10 OR length(phone) > 20 OR length(email) > 150
            OR greatest(length(first_name), length(last_name), length(state), length(insurance_id)) > 50
            OR greatest(length(city), length(insurance_provider)) > 100) IS TRUE AS invalid
    FROM (SELECT *, trim(patient_id, (FROM white_space)) AS source_id FROM clean_patients)
),
decided AS (
    SELECT *,
           CASE WHEN invalid THEN 'invalid'
                WHEN stored_id IS NOT NULL OR raw_id > min(raw_id) OVER (PARTITION BY source_id, invalid) THEN 'exists'
                ELSE 'inserted' END AS outcome
    FROM checked
),
fresh AS (
    SELECT source_id,
           (SELECT coalesce(max(patient_id), 0) FROM patients) + row_number() OVER (ORDER BY raw_id) AS new_id
    FROM decided
    WHERE outcome = 'inserted'
)
SELECT raw_id, source_id AS source_patient_id, outcome, if(invalid, NULL, coalesce(stored_id, new_id)) AS patient_id
FROM decided LEFT JOIN fresh USING (source_id)
