-- uses: rated_runs
SELECT log_id, row_number() OVER (ORDER BY run_timestamp, log_id) - 1 AS run_index, run_timestamp, rows_extracted,
       rows_loaded, rows_rejected, points / 100 AS rejection_rate_pct, duration_seconds, status,
       ifnull(error_message, 'None') AS error_message
FROM rated_runs
