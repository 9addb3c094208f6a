-- Completed visits up to the as-of date without a visit-level charge code.
SELECT a.csn, a.mrn, a.appt_date, a.department_name,
  (SELECT count(DISTINCT c.charge_line_id) FROM charges c WHERE c.pat_enc_csn_id = a.csn)::BIGINT AS n_other_lines
FROM appointments a
WHERE lower(rtrim(a.appt_status)) = 'completed' AND a.appt_date <= DATE '2025-10-31'
  AND NOT EXISTS (SELECT 1 FROM charges c WHERE c.pat_enc_csn_id = a.csn AND rtrim(c.cpt_code) IN ('99201','99202','99203','99204','99205','99241','99242','99243','99244','99245','99381','99382','99383','99384','99385','99386','99387','92002','92004', '99211','99212','99213','99214','99215','99391','99392','99393','99394','99395','99396','99397','99421','99422','99423','99441','99442','99443','99495','99496','99024','92012','92014'))
