-- uses: patient_facts
SELECT admission_id, patient_id, patient_name, admission_date, discharge_date, primary_diagnosis_code,
       lag(discharge_date) OVER history AS prev_discharge_date,
       date_diff('day', prev_discharge_date, admission_date) AS days_since_last_discharge
FROM admissions JOIN patient_facts USING (patient_id)
WINDOW history AS (PARTITION BY patient_id ORDER BY admission_date, admission_id)
