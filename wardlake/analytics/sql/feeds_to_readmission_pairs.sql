-- uses: white_space, clean_patients, clean_admissions
WITH stays AS (SELECT *, trim(patient_id, (FROM white_space)) AS source_patient_id FROM clean_admissions),
people AS (
    SELECT trim(patient_id, (FROM white_space)) AS source_patient_id,
           first(first_name || ' ' || last_name ORDER BY raw_id) AS patient_name
    FROM clean_patients
    GROUP BY 1
)
SELECT stay.raw_id AS first_raw_id, back.raw_id AS readmission_raw_id, source_patient_id, patient_name,
       stay.discharge_date, back.admission_date AS readmission_date,
       date_diff('day', stay.discharge_date, back.admission_date) AS days_between
FROM stays stay JOIN stays back USING (source_patient_id) JOIN people USING (source_patient_id)
WHERE source_patient_id <> '' AND back.admission_date > stay.admission_date AND days_between BETWEEN 0 AND 30
