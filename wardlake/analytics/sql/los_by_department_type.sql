-- uses: stay_facts
SELECT department_name, admission_type, count(days) AS total_admissions,
       round(10 * sum(days) / count(days)) / 10 AS avg_length_of_stay, min(days) AS min_stay, max(days) AS max_stay
FROM stay_facts JOIN departments USING (department_id)
GROUP BY ALL
HAVING total_admissions > 0
