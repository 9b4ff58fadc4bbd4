-- uses: white_space, clean_lab_results, load_admissions
WITH stays(source_id, stay_key) AS (
    SELECT source_admission_id, admission_id FROM admissions
    UNION ALL SELECT trim(c.admission_id, (FROM white_space)), l.admission_id
              FROM load_admissions l JOIN clean_admissions c USING (raw_id) WHERE outcome = 'inserted'
),
rounded AS (
    SELECT *, trim(admission_id, (FROM white_space)) AS stay,
           try_cast(result_value::VARCHAR AS DECIMAL(10, 3)) AS measured,
           try_cast(reference_min::VARCHAR AS DECIMAL(10, 3)) AS low,
           try_cast(reference_max::VARCHAR AS DECIMAL(10, 3)) AS high
    FROM clean_lab_results
),
decided AS (
    SELECT *,
           CASE WHEN test_name IS NULL OR length(test_name) > 100 OR length(result_unit) > 30 OR low > high
                     OR list_count([measured, low, high]) < list_count([result_value, reference_min, reference_max])
                THEN 'invalid'
                WHEN parent IS NULL THEN 'orphan'
                ELSE 'inserted' END AS outcome
    FROM rounded LEFT JOIN (SELECT source_id AS stay, min(stay_key) AS parent FROM stays GROUP BY ALL) USING (stay)
),
fresh AS (
    SELECT raw_id,
           (SELECT coalesce(max(l.lab_result_id), 0) FROM lab_results l) + row_number() OVER (ORDER BY raw_id)
               AS lab_result_id,
           parent AS admission_id, measured AS result_value, low AS reference_min, high AS reference_max, is_abnormal
    FROM decided
    WHERE outcome = 'inserted'
)
SELECT * FROM (SELECT raw_id, outcome FROM decided) LEFT JOIN fresh USING (raw_id)
