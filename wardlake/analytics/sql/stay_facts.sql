-- Stays with their flag as 0 or 1, their length and their month.
-- The statements scale a ratio before they divide, so that round() sees an exact half as a half.
SELECT *, if(readmission_flag, 1, 0) AS flagged, discharge_date - admission_date AS days,
       date_trunc('month', admission_date)::DATE AS admission_month
FROM admissions
