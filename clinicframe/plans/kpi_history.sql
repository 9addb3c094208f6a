-- Monthly completed visits per specialty over the three fiscal years before the latest.
WITH mx AS (SELECT max(fiscal_year) AS m FROM appointments),
monthly AS (
  SELECT a.fiscal_year, a.month_start, upper(rtrim(a.dept_specialty_name)) AS spec, count(*) AS tot
  FROM appointments a, mx
  WHERE lower(rtrim(a.appt_status)) = 'completed'
    AND a.fiscal_year >= mx.m - 3 AND a.fiscal_year <= mx.m - 1
  GROUP BY ALL
),
fy AS (SELECT spec, fiscal_year, sum(tot) AS fy_tot FROM monthly GROUP BY ALL),
fy_prior AS (
  SELECT a.spec, a.fiscal_year, a.fy_tot,
    (SELECT b.fy_tot FROM fy b
      WHERE b.spec = a.spec AND b.fiscal_year < a.fiscal_year
      ORDER BY b.fiscal_year DESC LIMIT 1) AS prior_tot
  FROM fy a
)
SELECT
  m.fiscal_year::INTEGER AS fiscal_year,
  m.month_start,
  m.spec AS dept_specialty_name,
  m.tot::BIGINT AS specialty_monthly_total,
  p.tot::BIGINT AS previous_year_monthly_total,
  CASE WHEN p.tot IS NULL OR p.tot = 0 THEN NULL ELSE
    CAST((sign(m.tot - p.tot) * ((2 * abs(m.tot - p.tot) * 10000 + p.tot) // (2 * p.tot))) / 10000.0 AS DECIMAL(18,4))
  END AS fiscal_period_variance,
  f.fy_tot::BIGINT AS specialty_fy_total,
  CAST(((2 * f.fy_tot * 1000000 + 12) // 24) / 1000000.0 AS DECIMAL(18,6)) AS avg_monthly_volume,
  CASE WHEN m.spec IS NULL OR f.prior_tot IS NULL OR f.prior_tot = 0 THEN NULL ELSE
    CAST((sign(f.fy_tot - f.prior_tot) * ((2 * abs(f.fy_tot - f.prior_tot) * 10000 + f.prior_tot) // (2 * f.prior_tot))) / 10000.0 AS DECIMAL(18,4))
  END AS fiscal_year_variance,
  CAST(((2 * m.tot * 10000 + f.fy_tot) // (2 * f.fy_tot)) / 10000.0 AS DECIMAL(18,4)) AS annualized_weighted_avg
FROM monthly m
JOIN fy_prior f ON f.spec IS NOT DISTINCT FROM m.spec AND f.fiscal_year = m.fiscal_year
LEFT JOIN monthly p ON p.spec = m.spec AND p.month_start = CAST(m.month_start - INTERVAL 12 MONTH AS DATE)
