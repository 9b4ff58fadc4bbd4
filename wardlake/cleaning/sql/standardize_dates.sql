-- Every feed date under the first of the seven forms that fits it and names a real day.
-- uses: white_space
WITH delivered(source_column, raw_id, text) AS (
    SELECT 'date_of_birth', raw_id, date_of_birth FROM patients_raw
    UNION ALL SELECT 'admission_date', raw_id, admission_date FROM admissions_raw
    UNION ALL SELECT 'discharge_date', raw_id, discharge_date FROM admissions_raw
    UNION ALL SELECT 'test_date', raw_id, test_date FROM lab_results_raw
),
tidied AS (
    SELECT source_column, raw_id, regexp_replace(trim(text, (FROM white_space)), '[\s\v\x85\p{Z}]+', ' ', 'g') AS t
    FROM delivered
),
attempts AS (
    SELECT source_column, raw_id, [
        if(t SIMILAR TO '\d{4}-\d\d?-\d\d?', try_strptime(t, '%Y-%m-%d'), NULL),
        if(t SIMILAR TO '\d\d?/\d\d?/\d{4}', try_strptime(t, '%m/%d/%Y'), NULL),
        if(t SIMILAR TO '\d\d?-\d\d?-\d{4}', try_strptime(t, '%d-%m-%Y'), NULL),
        if(t SIMILAR TO '\d\d?/\d\d?/\d{4}', try_strptime(t, '%d/%m/%Y'), NULL),
        if(t SIMILAR TO '\d{4}/\d\d?/\d\d?', try_strptime(t, '%Y/%m/%d'), NULL),
        if(t SIMILAR TO '[A-Za-z]{3} \d\d?, \d{4}', try_strptime(t, '%b %d, %Y'), NULL),
        if(t SIMILAR TO '\d\d? [A-Za-z]+ \d{4}', try_strptime(t, '%d %B %Y'), NULL)
    ] AS tried
    FROM tidied
),
chosen AS (
    SELECT *, list_position([year(moment) >= 1 FOR moment IN tried], true) AS form FROM attempts
)
SELECT source_column, raw_id, tried[form]::DATE AS parsed_date, form::BIGINT AS format_number
FROM chosen
