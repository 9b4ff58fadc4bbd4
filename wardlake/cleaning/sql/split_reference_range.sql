-- uses: judged_lab_results
SELECT r.test_name, reference_range, reference_min, reference_max,
       CASE WHEN reference_min IS NULL THEN 'unparsed'
            WHEN reference_min > reference_max THEN 'reversed'
            ELSE 'usable' END AS status,
       count(*) AS row_count, min(raw_id) AS first_raw_id
FROM lab_results_raw r JOIN judged_lab_results USING (raw_id)
GROUP BY ALL
