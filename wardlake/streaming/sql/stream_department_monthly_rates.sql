-- uses: stay_facts
SELECT admission_month, department_name, count(*) AS total_admissions, sum(flagged)::BIGINT AS readmissions,
       round(10000 * readmissions / total_admissions) / 100 AS readmission_rate_pct
FROM stay_facts JOIN departments USING (department_id)
GROUP BY 1, 2
