-- uses: overall_readmission_rate
SELECT (SELECT count(DISTINCT patient_id) FROM admissions) AS total_patients,
       * RENAME (readmission_rate_pct AS overall_readmission_rate_pct),
       (SELECT primary_diagnosis_code FROM admissions GROUP BY 1 ORDER BY count_if(readmission_flag) DESC, 1 LIMIT 1)
           AS top_readmission_diagnosis
FROM overall_readmission_rate
WHERE total_readmissions > 0
