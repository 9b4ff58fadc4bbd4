-- uses: stay_facts
SELECT admission_month, department_id, count(*) FILTER (year(created_at) < 2024) AS admissions_before,
       count(*) AS total_admissions, sum(flagged)::BIGINT AS readmissions,
       round(10000 * readmissions / total_admissions) / 100 AS readmission_rate_pct,
       CASE admissions_before WHEN 0 THEN 'inserted' WHEN total_admissions THEN 'unchanged' ELSE 'updated' END
           AS merge_action
FROM stay_facts
GROUP BY 1, 2
