-- Per month of last unassigned visit: patients, assigned later, median days to assignment.
WITH cohort AS (
  SELECT mrn, min(appt_date) AS earliest_no_pcp_appt_date, max(appt_date) AS latest_no_pcp_appt_date
  FROM appointments
  WHERE lower(rtrim(appt_status)) = 'completed' AND mrn IS NOT NULL
    AND (pcp_prov_id IS NULL OR rtrim(pcp_prov_id) IN ('55555', '80355555', '44444', '88888'))
    AND upper(rtrim(dept_specialty_name)) IN ('FAMILY MEDICINE', 'PEDIATRICS SPECIALTIES', 'INTERNAL MEDICINE', 'PRIMARY CARE')
    AND appt_date >= DATE '2022-10-01'
  GROUP BY mrn
),
res AS (
  SELECT c.mrn, a.pcp_prov_id, a.pcp_name, a.appt_date,
    row_number() OVER (PARTITION BY c.mrn ORDER BY a.appt_time ASC NULLS LAST, a.csn) AS rn
  FROM cohort c JOIN appointments a ON a.mrn = c.mrn
  WHERE a.pcp_prov_id IS NOT NULL AND rtrim(a.pcp_prov_id) NOT IN ('55555', '80355555', '44444', '88888')
    AND a.appt_date > c.latest_no_pcp_appt_date
),
snap AS (SELECT * FROM pcp_snapshot WHERE lower(rtrim(pcp_status)) = 'has pcp'),
up AS (
  SELECT c.mrn, c.earliest_no_pcp_appt_date, c.latest_no_pcp_appt_date,
    CASE WHEN n.mrn IS NOT NULL THEN 'Yes' ELSE 'No' END AS only_nurse_encs,
    coalesce(s.cur_pcp_prov_id, r.pcp_prov_id) AS pcp_prov_id,
    coalesce(s.pcp_name, r.pcp_name) AS pcp_name,
    coalesce(r.appt_date, s.pcp_report_date) AS pcp_update_date,
    (year(DATE '2025-10-31') - year(p.birth_date) - CASE WHEN 10 < month(p.birth_date) OR (10 = month(p.birth_date) AND 31 < day(p.birth_date)) THEN 1 ELSE 0 END)::INTEGER AS current_pt_age
  FROM cohort c
  LEFT JOIN (SELECT * FROM res WHERE rn = 1) r ON r.mrn = c.mrn
  LEFT JOIN snap s ON s.pat_mrn_id = c.mrn
  LEFT JOIN nurse_only_patients n ON n.mrn = c.mrn
  JOIN patients p ON p.mrn = c.mrn
),
pp AS (SELECT mrn, max(latest_no_pcp_appt_date) AS latest, min(pcp_update_date) AS updated FROM up GROUP BY mrn)
SELECT CAST(date_trunc('month', latest) AS DATE) AS month_start, count(*)::BIGINT AS n_patients,
  count(updated)::BIGINT AS n_assigned, quantile_cont(updated - latest, 0.5)::DOUBLE AS median_days_to_assignment
FROM pp GROUP BY ALL
