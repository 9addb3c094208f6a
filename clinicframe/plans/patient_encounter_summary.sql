-- Per patient: appointments by outcome, first and last completed visit, specialties seen.
SELECT mrn, count(*)::BIGINT AS n_appointments,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'completed')::BIGINT AS n_completed,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'canceled')::BIGINT AS n_canceled,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'no show')::BIGINT AS n_no_show,
  min(appt_date) FILTER (WHERE lower(rtrim(appt_status)) = 'completed') AS first_completed_date,
  max(appt_date) FILTER (WHERE lower(rtrim(appt_status)) = 'completed') AS last_completed_date,
  count(DISTINCT upper(rtrim(dept_specialty_name))) FILTER (WHERE lower(rtrim(appt_status)) = 'completed')::BIGINT AS n_specialties
FROM appointments WHERE mrn IS NOT NULL
GROUP BY mrn
