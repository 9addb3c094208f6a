-- Exact median and 90th percentile booking lead days per department and month.
SELECT department_name, month_start, count(*)::BIGINT AS n_rows,
  count(CASE WHEN regexp_full_match(trim(days_to_appt), '[+-]?[0-9]+') THEN try_cast(trim(days_to_appt) AS INTEGER) END)::BIGINT AS n_with_lead,
  quantile_cont(CASE WHEN regexp_full_match(trim(days_to_appt), '[+-]?[0-9]+') THEN try_cast(trim(days_to_appt) AS INTEGER) END, 0.5)::DOUBLE AS median_lead,
  quantile_cont(CASE WHEN regexp_full_match(trim(days_to_appt), '[+-]?[0-9]+') THEN try_cast(trim(days_to_appt) AS INTEGER) END, 0.9)::DOUBLE AS p90_lead
FROM appointments GROUP BY ALL
