-- Scheduled appointments after the as-of date per department and week.
SELECT department_name,
  CAST(date_trunc('week', appt_date) AS DATE) AS week_start,
  count(*)::BIGINT AS n_scheduled,
  count(DISTINCT mrn)::BIGINT AS n_patients,
  count(*) FILTER (WHERE pcp_prov_id IS NULL OR rtrim(pcp_prov_id) IN ('55555', '80355555', '44444', '88888'))::BIGINT AS n_placeholder_pcp
FROM appointments
WHERE appt_date > DATE '2025-10-31' AND lower(rtrim(appt_status)) = 'scheduled'
GROUP BY ALL
