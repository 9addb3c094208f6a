-- Share of completed visits followed by another completed visit of the patient within 30 days.
WITH v AS (
  SELECT mrn, appt_date, appt_time, upper(rtrim(dept_specialty_name)) AS spec, month_start
  FROM appointments WHERE lower(rtrim(appt_status)) = 'completed' AND mrn IS NOT NULL
),
f AS (
  SELECT a.*, EXISTS (SELECT 1 FROM v b WHERE b.mrn = a.mrn AND b.appt_time > a.appt_time
                        AND b.appt_date <= a.appt_date + 30) AS returned
  FROM v a
)
SELECT spec AS dept_specialty_name, month_start, count(*)::BIGINT AS n_visits,
  count(*) FILTER (WHERE returned)::BIGINT AS n_returned,
  CAST((sign(count(*) FILTER (WHERE returned)) * ((2 * abs(count(*) FILTER (WHERE returned)) * 10000 + (count(*))) // (2 * (count(*))))) / 10000.0 AS DECIMAL(6,4)) AS return_rate
FROM f GROUP BY ALL
