-- Size, span, missing and repeated days, business days and bad month starts of the date dimension.
SELECT count(*)::BIGINT AS n_rows, min(date) AS first_date, max(date) AS last_date,
  ((max(date) - min(date)) + 1 - count(DISTINCT date))::BIGINT AS n_missing_days,
  (count(*) - count(DISTINCT date))::BIGINT AS n_repeated_dates,
  count(*) FILTER (WHERE isbusinessday)::BIGINT AS n_business_days,
  count(*) FILTER (WHERE month_start IS DISTINCT FROM CAST(date_trunc('month', date) AS DATE))::BIGINT AS n_bad_month_start
FROM dim_date
