WITH stays AS (
    SELECT admission_id, readmission_flag,
           CASE WHEN bool_or(severity = 'Critical') THEN 'Critical'
                WHEN bool_or(severity = 'Severe') THEN 'Severe'
                WHEN bool_or(severity = 'Moderate') THEN 'Moderate'
                WHEN bool_or(severity = 'Mild') THEN 'Mild'
                ELSE 'Unknown' END AS worst_severity,
           bool_or(diagnosis_type = 'Comorbidity') IS TRUE AS has_comorbidity
    FROM admissions LEFT JOIN diagnoses USING (admission_id)
    GROUP BY 1, 2
)
SELECT worst_severity, has_comorbidity, count(*) AS total_admissions,
       count(*) FILTER (readmission_flag) AS readmissions,
       round(10000 * readmissions / total_admissions) / 100 AS readmission_rate_pct
FROM stays
GROUP BY 1, 2
