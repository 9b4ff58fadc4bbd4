-- uses: patient_histories, patient_facts
SELECT patient_id, patient_name, age, insurance_provider, total_admissions AS admission_count, total_readmissions,
       first_admission, last_admission, date_diff('day', first_admission, last_admission) AS days_as_patient
FROM patient_histories JOIN patient_facts USING (patient_id)
WHERE total_admissions >= 3
ORDER BY total_admissions DESC, patient_id
LIMIT 20
