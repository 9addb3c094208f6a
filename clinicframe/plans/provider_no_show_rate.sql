-- No-show rate per visit provider and fiscal quarter up to the as-of date.
WITH g AS (
  SELECT visit_prov_id, fiscal_year, ((month(fiscal_yearmonth) - 1) // 3 + 1) AS fiscal_quarter,
    count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'completed') AS c,
    count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'no show') AS n
  FROM appointments
  WHERE appt_date <= DATE '2025-10-31' AND visit_prov_id IS NOT NULL
    AND lower(rtrim(appt_status)) IN ('completed', 'no show')
  GROUP BY ALL
)
SELECT visit_prov_id, fiscal_year::INTEGER AS fiscal_year, fiscal_quarter::INTEGER AS fiscal_quarter,
  c::BIGINT AS n_completed, n::BIGINT AS n_no_show,
  CAST((sign(n) * ((2 * abs(n) * 10000 + (c + n)) // (2 * (c + n)))) / 10000.0 AS DECIMAL(6,4)) AS no_show_rate
FROM g
