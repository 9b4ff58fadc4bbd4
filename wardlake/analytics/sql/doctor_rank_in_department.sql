-- uses: stay_facts
WITH rated AS (
    SELECT doctor_id, stay_facts.department_id, concat(first_name, ' ', last_name) AS doctor_name, specialization,
           department_name, count(*) AS total_admissions,
           round(10000 * sum(flagged) / count(*)) / 100 AS readmission_rate_pct
    FROM stay_facts JOIN departments USING (department_id) JOIN doctors USING (doctor_id)
    GROUP BY ALL
    HAVING total_admissions >= 10
)
SELECT *,
       1 + (SELECT count(*) FROM rated higher
            WHERE higher.department_id = own.department_id AND higher.readmission_rate_pct > own.readmission_rate_pct)
           AS rank_in_department
FROM rated own
