-- uses: overall_readmission_rate, highest_rate_department, high_risk_count
SELECT readmission_rate_pct,
       (SELECT department_name FROM highest_rate_department) AS top_department,
       (SELECT top.readmission_rate_pct FROM highest_rate_department top) AS top_department_rate_pct,
       (FROM high_risk_count) AS high_risk_patients,
       avg_length_of_stay
FROM overall_readmission_rate
