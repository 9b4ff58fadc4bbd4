-- uses: clean_lab_results
SELECT * FROM clean_lab_results
