-- uses: white_space
WITH named AS (
    SELECT patient_id, date_of_birth, lower(trim(first_name, (FROM white_space))) AS given,
           lower(trim(last_name, (FROM white_space))) AS family
    FROM patients
),
members AS (
    SELECT patient_id, min(patient_id) OVER person AS kept_patient_id
    FROM named
    WHERE given <> '' AND family <> ''
    WINDOW person AS (PARTITION BY date_of_birth, given, family)
    QUALIFY count(*) OVER person > 1
),
stays AS (SELECT * FROM admissions JOIN members USING (patient_id))
SELECT *,
       (SELECT count(*) FROM stays s WHERE s.patient_id = m.patient_id) AS stays_before,
       (SELECT count(*) FROM stays s WHERE s.kept_patient_id = m.patient_id) AS stays_after,
       (SELECT count(*) FROM stays s JOIN stays back USING (kept_patient_id)
        WHERE s.patient_id = m.patient_id AND back.patient_id <> s.patient_id
          AND back.admission_date > s.admission_date
          AND back.admission_date - s.discharge_date BETWEEN 0 AND 30) AS new_readmission_pairs
FROM members m
