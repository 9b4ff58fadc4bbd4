-- uses: rate_by_department
SELECT department_name, readmission_rate_pct FROM rate_by_department ORDER BY 2 DESC, 1 LIMIT 1
