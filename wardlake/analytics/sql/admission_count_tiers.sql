-- uses: patient_histories
SELECT ['High Risk', 'Medium-High', 'Medium-Low', 'Low Risk'][quartile] AS risk_tier, count(*) AS patient_count,
       sum(stays)::BIGINT AS total_admissions, min(stays) AS min_admissions, max(stays) AS max_admissions
FROM (
    SELECT total_admissions AS stays, ntile(4) OVER (ORDER BY total_admissions DESC, patient_id) AS quartile
    FROM patient_histories
)
GROUP BY 1
