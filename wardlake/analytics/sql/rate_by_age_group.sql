-- uses: patient_facts
WITH bands(age_group, group_order, youngest, oldest) AS (VALUES
    ('Under 18', 1::BIGINT, -9999, 17), ('18-34', 2, 18, 34), ('35-49', 3, 35, 49), ('50-64', 4, 50, 64),
    ('65+', 5, 65, 9999)
)
SELECT age_group, group_order, count(*) AS total_admissions, count(*) FILTER (readmission_flag) AS readmissions,
       round(10000 * readmissions / total_admissions) / 100 AS readmission_rate_pct
FROM admissions JOIN patient_facts USING (patient_id) JOIN bands ON age BETWEEN youngest AND oldest
GROUP BY age_group, group_order
