-- Seasonal monthly targets for the current fiscal year beside year-to-date actuals.
WITH mx AS (SELECT max(fiscal_year) AS m FROM appointments),
monthly AS (
  SELECT a.fiscal_year, a.month_start, upper(rtrim(a.dept_specialty_name)) AS spec, count(*) AS tot
  FROM appointments a, mx
  WHERE lower(rtrim(a.appt_status)) = 'completed' AND a.fiscal_year >= mx.m - 3 AND a.fiscal_year <= mx.m - 1
  GROUP BY ALL
),
fy AS (SELECT spec, fiscal_year, sum(tot) AS fy_tot FROM monthly GROUP BY ALL),
h AS (
  SELECT m.fiscal_year, m.month_start, m.spec, f.fy_tot,
    ((2 * m.tot * 10000 + f.fy_tot) // (2 * f.fy_tot)) AS share4
  FROM monthly m JOIN fy f ON f.spec IS NOT DISTINCT FROM m.spec AND f.fiscal_year = m.fiscal_year
),
y AS (SELECT max(fiscal_year) AS y FROM h),
t AS (
  SELECT CAST(h.month_start + INTERVAL 12 MONTH AS DATE) AS month_start, h.spec,
    (SELECT (2 * sum(b.share4) * 100 + count(*)) // (2 * count(*)) FROM h b
       WHERE b.spec IS NOT DISTINCT FROM h.spec AND month(b.month_start) IS NOT DISTINCT FROM month(h.month_start)) AS mean6,
    CASE WHEN h.spec IS NULL THEN NULL ELSE (SELECT max(b.fy_tot) FROM h b WHERE b.spec = h.spec) * 105 END AS target2
  FROM h, y WHERE h.fiscal_year = y.y
),
act AS (
  SELECT upper(rtrim(a.dept_specialty_name)) AS spec, a.month_start, a.fiscal_year,
    max(month(a.fiscal_yearmonth)) AS fiscal_period, count(*) AS visits
  FROM appointments a, mx
  WHERE lower(rtrim(a.appt_status)) = 'completed' AND a.fiscal_year = mx.m
  GROUP BY ALL
),
run AS (
  SELECT *, sum(visits) OVER w AS ytd, count(*) OVER w AS months
  FROM act WINDOW w AS (PARTITION BY spec, fiscal_year ORDER BY month_start ASC NULLS FIRST ROWS UNBOUNDED PRECEDING)
)
SELECT t.month_start, t.spec AS dept_specialty_name,
  CAST(t.mean6 / 1000000.0 AS DECIMAL(18,6)) AS target_weighted_average,
  CAST(t.target2 / 100.0 AS DECIMAL(18,2)) AS fiscal_year_target,
  CAST(((2 * t.mean6 * t.target2 + 100) // 200) / 1000000.0 AS DECIMAL(18,6)) AS target_average_monthly_volume,
  r.fiscal_year::INTEGER AS fiscal_year, r.fiscal_period::INTEGER AS fiscal_period, r.visits::BIGINT AS visits,
  r.ytd::BIGINT AS visits_ytd, r.months::BIGINT AS months_so_far,
  CASE WHEN r.months IS NULL THEN NULL ELSE CAST(((2 * r.ytd * 1000000 + r.months) // (2 * r.months)) / 1000000.0 AS DECIMAL(18,6)) END AS annual_volume_projection
FROM t LEFT JOIN run r ON r.month_start = t.month_start AND r.spec = t.spec
