-- Patient-by-year matrix of completed visits with the busiest provider.
WITH src AS (
  SELECT mrn, year(appt_date) AS y, count(*) AS n
  FROM appointments
  WHERE lower(rtrim(appt_status)) = 'completed' AND mrn IS NOT NULL AND visit_prov_id IS NOT NULL
    AND length(rtrim(visit_prov_id)) < 7 AND year(appt_date) > 2020
  GROUP BY mrn, visit_prov_id, visit_provider_name, year(appt_date)
)
SELECT mrn,
  max(n) FILTER (WHERE y = 2021)::BIGINT AS y2021, max(n) FILTER (WHERE y = 2022)::BIGINT AS y2022,
  max(n) FILTER (WHERE y = 2023)::BIGINT AS y2023, max(n) FILTER (WHERE y = 2024)::BIGINT AS y2024
FROM src GROUP BY mrn
