-- uses: judged_lab_results
SELECT * EXCLUDE (reason) FROM judged_lab_results WHERE reason IS NULL
