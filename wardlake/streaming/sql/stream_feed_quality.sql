-- uses: judged_lab_results
WITH days AS (
    SELECT load_timestamp::DATE AS load_date, count(*) AS rows_received,
           count(*) FILTER (reason LIKE '%test_date') AS rejected_date,
           count(*) FILTER (reason LIKE '%admission_id') AS rejected_admission,
           count(*) FILTER (reason IS NULL AND judged.result_value IS NULL) AS unparseable_values,
           round(10000 * count(reason) / count(*)) AS points
    FROM judged_lab_results judged JOIN lab_results_raw USING (raw_id)
    GROUP BY 1
)
SELECT * EXCLUDE (points), points / 100 AS rejection_rate_pct, (10000 - points) / 100 AS quality_score_pct FROM days
