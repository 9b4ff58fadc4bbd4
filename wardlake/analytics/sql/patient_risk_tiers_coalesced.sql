-- uses: patient_histories
SELECT patient_id, total_admissions, total_readmissions, mean_tenths / 10 AS avg_los,
       round(hundredths) / 100 AS risk_score,
       ['High Risk', 'Medium-High', 'Medium-Low', 'Low Risk'][ntile(4) OVER (ORDER BY hundredths DESC, patient_id)]
           AS risk_tier
FROM (
    SELECT *, (100 * total_admissions * (total_admissions + 3 * total_readmissions) + 50 * total_days)
              / total_admissions AS hundredths
    FROM patient_histories
)
