SELECT test_name, count(result_value) AS total_tests, count(result_value) FILTER (is_abnormal) AS abnormal_count,
       round(10000 * abnormal_count / total_tests) / 100 AS abnormal_rate_pct,
       round((1000 * sum(result_value))::BIGINT / total_tests) / 1000 AS avg_result_value,
       abnormal_rate_pct > 50 AS above_threshold
FROM lab_results
GROUP BY 1
HAVING total_tests > 0
