SELECT admission_id, patient_id, admission_date, stay.readmission_flag AS previous_flag,
       stay.readmission_flag OR count(*) OVER (
           PARTITION BY patient_id ORDER BY admission_date
           RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 30 DAYS FOLLOWING
       ) > 0 AS readmission_flag,
       days_to_readmission
FROM admissions stay
