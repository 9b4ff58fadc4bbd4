-- All pairs of a discharge and a return of the same patient within 30 days, found by brute force.
SELECT stay.admission_id AS first_admission_id, back.admission_id AS readmission_id, patient_id,
       stay.admission_date AS first_admission_date, stay.discharge_date, back.admission_date AS readmission_date,
       date_diff('day', stay.discharge_date, back.admission_date) AS days_between
FROM admissions stay JOIN admissions back USING (patient_id)
WHERE back.admission_date > stay.admission_date AND days_between BETWEEN 0 AND 30
