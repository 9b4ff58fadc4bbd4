-- uses: stay_pairs
WITH marked AS (
    SELECT patient_id, readmission_flag AS reported,
           admission_id IN (SELECT first_admission_id FROM stay_pairs) AS after_discharge,
           EXISTS (FROM admissions back
                   WHERE back.patient_id = stay.patient_id
                     AND back.admission_date - stay.admission_date BETWEEN 1 AND 30)
               AS after_admission
    FROM admissions stay
)
SELECT reported, after_discharge, after_admission, count(*) AS admissions, count(DISTINCT patient_id) AS patients,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS share_pct
FROM marked
GROUP BY 1, 2, 3
