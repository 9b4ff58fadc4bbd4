-- uses: stay_facts, patient_facts
SELECT admission_id, admission_month, patient_id, age, insurance_provider, department_name, specialization,
       days AS length_of_stay, readmission_flag,
       (SELECT count(*) FROM lab_results c WHERE c.admission_id = stay.admission_id) AS lab_count,
       (SELECT count(*) FROM lab_results c WHERE c.admission_id = stay.admission_id AND is_abnormal)
           AS abnormal_lab_count,
       (SELECT count(DISTINCT diagnosis_id) FROM diagnoses c WHERE c.admission_id = stay.admission_id)
           AS diagnosis_count,
       (SELECT count(DISTINCT medication_id) FROM medications c WHERE c.admission_id = stay.admission_id)
           AS medication_count
FROM stay_facts stay
LEFT JOIN patient_facts USING (patient_id)
LEFT JOIN departments USING (department_id)
LEFT JOIN doctors USING (doctor_id)
