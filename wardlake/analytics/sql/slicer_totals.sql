-- uses: stay_facts
SELECT admission_month, department_name, admission_type, count(DISTINCT patient_id) AS total_patients,
       count(*) AS total_admissions, sum(flagged)::BIGINT AS readmissions,
       round(10000 * readmissions / total_admissions) / 100 AS readmission_rate_pct,
       round(100 * sum(days) / count(days)) / 100 AS avg_length_of_stay
FROM stay_facts JOIN departments USING (department_id)
GROUP BY CUBE (admission_month, department_name, admission_type)
HAVING total_admissions > 0
