-- Booked, completed, no-show and canceled appointments per visit provider and day.
SELECT visit_prov_id, appt_date,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) IS NULL OR lower(rtrim(appt_status)) <> 'canceled')::BIGINT AS n_booked,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'completed')::BIGINT AS n_completed,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'no show')::BIGINT AS n_no_show,
  count(*) FILTER (WHERE lower(rtrim(appt_status)) = 'canceled')::BIGINT AS n_canceled
FROM appointments WHERE visit_prov_id IS NOT NULL
GROUP BY ALL
