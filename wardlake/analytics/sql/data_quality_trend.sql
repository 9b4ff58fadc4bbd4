-- uses: rated_runs
SELECT log_id, run_timestamp, rows_extracted, rows_loaded, rows_rejected, points / 100 AS rejection_rate_pct,
       (10000 - points) / 100 AS quality_score_pct, earlier / 100 AS prev_rejection_rate,
       (points - earlier) / 100 AS rejection_rate_change
FROM (SELECT *, lag(points) OVER (ORDER BY run_timestamp, log_id) AS earlier FROM rated_runs WHERE status = 'SUCCESS')
