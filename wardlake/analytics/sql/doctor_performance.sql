-- uses: stay_facts
SELECT doctor_id, concat(first_name, ' ', last_name) AS doctor_name, specialization, department_name,
       count(*) AS total_admissions, sum(flagged)::BIGINT AS readmissions,
       round(10000 * sum(flagged) / count(*)) / 100 AS readmission_rate_pct,
       round(10 * sum(days) / count(days)) / 10 AS avg_los
FROM doctors JOIN departments USING (department_id) JOIN stay_facts USING (doctor_id)
GROUP BY ALL
HAVING total_admissions >= 20
