SELECT primary_diagnosis_code, count(*) AS total_admissions, count(*) FILTER (readmission_flag) AS readmissions,
       round(10000 * readmissions / total_admissions) / 100 AS readmission_rate_pct
FROM admissions
GROUP BY 1
HAVING total_admissions > 10
ORDER BY 4 DESC, 1
LIMIT 10
