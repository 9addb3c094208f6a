-- Business days between booking (midnight) and appointment, end counted and not: a direct count over the calendar.
SELECT a.csn, a.appt_made_date, a.appt_time,
  (SELECT sum(CASE WHEN d.isbusinessday THEN 1 ELSE 0 END) FROM dim_date d
    WHERE CAST(d.date AS TIMESTAMP) >= CAST(a.appt_made_date AS TIMESTAMP) AND CAST(d.date AS TIMESTAMP) <= a.appt_time)::INTEGER AS lead_business_days_inc,
  (SELECT sum(CASE WHEN d.isbusinessday THEN 1 ELSE 0 END) FROM dim_date d
    WHERE CAST(d.date AS TIMESTAMP) >= CAST(a.appt_made_date AS TIMESTAMP) AND CAST(d.date AS TIMESTAMP) < a.appt_time)::INTEGER AS lead_business_days_exc
FROM appointments a
