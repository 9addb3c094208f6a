-- Completed visits and distinct providers per patient and calendar year.
SELECT mrn, year(appt_date)::INTEGER AS calendar_year, count(*)::BIGINT AS n_visits,
  count(DISTINCT visit_prov_id)::BIGINT AS n_providers
FROM appointments WHERE lower(rtrim(appt_status)) = 'completed' AND mrn IS NOT NULL
GROUP BY ALL
