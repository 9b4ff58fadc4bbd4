-- uses: judged_lab_results
SELECT test_name, result_text, count(*) AS row_count, min(raw_id) AS first_raw_id
FROM (SELECT *, trim(result_value, (FROM white_space)) AS result_text FROM lab_results_raw)
WHERE raw_id IN (SELECT raw_id FROM judged_lab_results WHERE result_value IS NULL)
GROUP BY ALL
