-- Each diagnosis code of the admissions feed in canonical spelling.
-- uses: white_space
SELECT code,
       code SIMILAR TO '[A-Z]\d\d(\.[A-Z\d]{1,4})?' AS is_valid,
       count(*) AS row_count,
       count(*) FILTER (primary_diagnosis_code <> code) AS rows_respelled,
       min(raw_id) AS first_raw_id
FROM (SELECT *, coalesce(upper(trim(primary_diagnosis_code, (FROM white_space))), '') AS code FROM admissions_raw)
GROUP BY code
