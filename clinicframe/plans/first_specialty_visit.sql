-- First completed visit of each patient in each specialty.
WITH r AS (
  SELECT mrn, upper(rtrim(dept_specialty_name)) AS dept_specialty_name, csn, appt_time, department_name,
    row_number() OVER (PARTITION BY mrn, upper(rtrim(dept_specialty_name)) ORDER BY appt_time ASC NULLS LAST, csn) AS rn
  FROM appointments
  WHERE lower(rtrim(appt_status)) = 'completed' AND mrn IS NOT NULL AND dept_specialty_name IS NOT NULL
)
SELECT mrn, dept_specialty_name, csn, appt_time, department_name FROM r WHERE rn = 1
