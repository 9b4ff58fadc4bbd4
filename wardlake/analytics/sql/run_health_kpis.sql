-- uses: rated_runs
SELECT count(*) AS total_runs,
       count(*) FILTER (status = 'SUCCESS') AS success_runs,
       count(*) FILTER (status = 'FAILED') AS failed_runs,
       count(*) FILTER (status = 'PARTIAL') AS partial_runs,
       max(run_timestamp) FILTER (status = 'SUCCESS') AS last_success_timestamp,
       last((10000 - points) / 100 ORDER BY run_timestamp, log_id) FILTER (status = 'SUCCESS') AS quality_score_pct
FROM rated_runs
