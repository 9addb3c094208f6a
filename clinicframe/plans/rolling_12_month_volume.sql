-- Completed visits per specialty and month with the trailing twelve-month total.
WITH m AS (
  SELECT upper(rtrim(dept_specialty_name)) AS spec, month_start, count(*) AS v
  FROM appointments WHERE lower(rtrim(appt_status)) = 'completed' GROUP BY ALL
)
SELECT a.spec AS dept_specialty_name, a.month_start, a.v::BIGINT AS monthly_visits,
  (SELECT sum(b.v) FROM m b WHERE b.spec IS NOT DISTINCT FROM a.spec
     AND b.month_start > CAST(a.month_start - INTERVAL 12 MONTH AS DATE) AND b.month_start <= a.month_start)::BIGINT AS rolling_12_visits
FROM m a
