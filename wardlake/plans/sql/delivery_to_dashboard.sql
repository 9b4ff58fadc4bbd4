-- uses: load_admissions
WITH stays AS (
    SELECT patient_id, admission_date, readmission_flag, false AS loaded FROM admissions
    UNION ALL SELECT l.patient_id, c.admission_date, c.readmission_flag, true
              FROM load_admissions l JOIN clean_admissions c USING (raw_id) WHERE outcome = 'inserted'
),
refreshed AS (
    SELECT *,
           readmission_flag OR count(*) OVER (
               PARTITION BY patient_id ORDER BY admission_date
               RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 30 DAYS FOLLOWING
           ) > 0 AS flagged
    FROM stays
)
SELECT date_trunc('month', admission_date)::DATE AS admission_month, count(*) AS total_admissions,
       count(*) FILTER (loaded) AS admissions_loaded,
       count(*) FILTER (flagged AND NOT readmission_flag) AS flags_set,
       count(*) FILTER (flagged) AS readmissions,
       round(10000 * readmissions / total_admissions) / 100 AS readmission_rate_pct
FROM refreshed
GROUP BY 1
