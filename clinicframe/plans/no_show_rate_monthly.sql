-- No-show rate per specialty and month up to the as-of date.
WITH g AS (
  SELECT upper(rtrim(dept_specialty_name)) AS dept_specialty_name, month_start,
    count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'completed') AS c,
    count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'no show') AS n
  FROM appointments WHERE appt_date <= DATE '2025-10-31'
  GROUP BY ALL
)
SELECT dept_specialty_name, month_start, c::BIGINT AS n_completed, n::BIGINT AS n_no_show,
  CAST((sign(n) * ((2 * abs(n) * 10000 + (c + n)) // (2 * (c + n)))) / 10000.0 AS DECIMAL(6,4)) AS no_show_rate
FROM g WHERE c + n > 0
