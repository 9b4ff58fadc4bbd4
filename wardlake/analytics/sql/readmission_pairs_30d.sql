-- uses: stay_pairs, patient_facts
SELECT first_admission_id, readmission_id, patient_id, patient_name, first_admission_date, discharge_date,
       readmission_date, days_between
FROM stay_pairs JOIN patient_facts USING (patient_id)
