-- uses: clean_admissions
SELECT * FROM clean_admissions
