WITH stays AS (
    SELECT admission_id, readmission_flag, round(10000 * count_if(is_abnormal) / count(*)) AS points
    FROM admissions JOIN lab_results USING (admission_id)
    GROUP BY ALL
),
tiers(abnormal_lab_tier, lowest, highest) AS (VALUES
    ('No Abnormal Labs', 0, 0), ('Low Abnormal (<25%)', 1, 2499), ('Medium Abnormal (25-50%)', 2500, 4999),
    ('High Abnormal (>50%)', 5000, 10000)
)
SELECT abnormal_lab_tier, count(*) AS admissions, count(*) FILTER (readmission_flag) AS readmissions,
       round(10000 * readmissions / count(*)) / 100 AS readmission_rate_pct
FROM stays JOIN tiers ON points BETWEEN lowest AND highest
GROUP BY 1
