-- Completed visits per specialty and age band at the visit.
WITH v AS (
  SELECT upper(rtrim(a.dept_specialty_name)) AS spec, (year(a.appt_date) - year(p.birth_date) - CASE WHEN month(a.appt_date) < month(p.birth_date) OR (month(a.appt_date) = month(p.birth_date) AND day(a.appt_date) < day(p.birth_date)) THEN 1 ELSE 0 END) AS age
  FROM appointments a LEFT JOIN patients p ON p.mrn = a.mrn
  WHERE lower(rtrim(a.appt_status)) = 'completed'
)
SELECT spec AS dept_specialty_name,
  CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age <= 17 THEN '0-17' WHEN age <= 34 THEN '18-34'
       WHEN age <= 49 THEN '35-49' WHEN age <= 64 THEN '50-64' ELSE '65+' END AS age_band,
  count(*)::BIGINT AS n_visits
FROM v GROUP BY ALL
