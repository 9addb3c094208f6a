-- Appointments per department and month by status.
SELECT department_name, month_start,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'completed')::BIGINT AS n_completed,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'canceled')::BIGINT AS n_canceled,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'no show')::BIGINT AS n_no_show,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'left without being seen')::BIGINT AS n_left_without_being_seen,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'scheduled')::BIGINT AS n_scheduled,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) IS NULL OR lower(rtrim(appt_status)) NOT IN ('completed', 'canceled', 'no show', 'left without being seen', 'scheduled'))::BIGINT AS n_other,
  count(*)::BIGINT AS n_total
FROM appointments
GROUP BY ALL
