-- uses: white_space, stay_facts
WITH expectations AS (
    SELECT doctor_id, flagged, avg(flagged) OVER (PARTITION BY department_id, admission_type, category) AS expected
    FROM (SELECT *, left(upper(trim(primary_diagnosis_code, (FROM white_space))), 3) AS category FROM stay_facts)
)
SELECT doctor_id, concat(first_name, ' ', last_name) AS doctor_name, count(*) AS total_admissions,
       sum(flagged)::BIGINT AS observed_readmissions, sum(expected) AS expected_readmissions,
       sum(flagged) / nullif(sum(expected), 0) AS observed_to_expected
FROM expectations JOIN doctors USING (doctor_id)
GROUP BY ALL
HAVING total_admissions >= 20
