-- Every staged lab result, parsed, with its reason for rejection.
-- uses: white_space, standardize_dates
WITH parsed AS (
    SELECT r.raw_id, admission_id, test_name, d.parsed_date AS test_date, result_unit,
           try_cast(regexp_extract(
               trim(result_value, (FROM white_space)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
           ) AS DOUBLE) AS measured,
           regexp_extract(reference_range, '([0-9.]+)[\s\p{Z}]*[-to]+[\s\p{Z}]*([0-9.]+)', ['low', 'high']) AS limits,
           try_cast(limits['low'] AS DOUBLE) AS low,
           try_cast(limits['high'] AS DOUBLE) AS high
    FROM lab_results_raw r
    JOIN standardize_dates d ON d.raw_id = r.raw_id AND d.source_column = 'test_date'
)
SELECT raw_id, admission_id, test_name, test_date,
       if(isfinite(measured), measured, NULL) AS result_value,
       result_unit,
       if(high IS NULL, NULL, low) AS reference_min,
       if(low IS NULL, NULL, high) AS reference_max,
       (result_value < reference_min OR result_value > reference_max) IS TRUE AS is_abnormal,
       CASE WHEN test_date IS NULL THEN 'Missing or unparseable test_date'
            WHEN coalesce(trim(admission_id, (FROM white_space)), '') = '' THEN 'Missing admission_id' END AS reason
FROM parsed
