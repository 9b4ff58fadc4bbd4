-- The run log with each run's rejection rate in basis points.
SELECT *, if(rows_extracted > 0, round(10000 * rows_rejected::HUGEINT / rows_extracted), 0) AS points FROM etl_run_log
