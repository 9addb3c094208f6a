-- Patient age in completed years on the day of each appointment.
SELECT a.csn, a.mrn, p.birth_date, a.appt_date, (year(a.appt_date) - year(p.birth_date) - CASE WHEN month(a.appt_date) < month(p.birth_date) OR (month(a.appt_date) = month(p.birth_date) AND day(a.appt_date) < day(p.birth_date)) THEN 1 ELSE 0 END)::INTEGER AS age_years
FROM appointments a JOIN patients p ON p.mrn = a.mrn
WHERE p.birth_date IS NOT NULL
