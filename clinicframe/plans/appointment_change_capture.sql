-- Merge action per daily file and accepted encounter key.
WITH tagged AS (
  SELECT *, CASE
      WHEN csn IS NULL OR regexp_full_match(csn, '\s*') OR upper(rtrim(csn)) = 'NULL' THEN 'missing_key'
      WHEN length(mrn) > 200 OR length(csn) > 200 OR length(prc_name) > 200 OR length(department_name) > 200 OR length(dept_specialty_name) > 200 OR length(center_name) > 200 OR length(enc_type_c) > 200 OR length(enc_type_title) > 200 OR length(age) > 200 OR length(pcp_prov_id) > 200 OR length(pcp_name) > 200 OR length(pcp_type) > 200 OR length(visit_provider_name) > 200 OR length(visit_provider_type) > 200 OR length(visit_prov_id) > 200 OR length(bp_systolic) > 200 OR length(bp_diastolic) > 200 OR length(temperature) > 200 OR length(pulse) > 200 OR length(weight) > 200 OR length(height) > 200 OR length(respirations) > 200 OR length(bmi) > 200 OR length(appt_status) > 200 OR length(days_to_appt) > 200 OR length(appt_length) > 200 OR length(cancel_reason) > 200 OR length(benefit_plan_id) > 200 OR length(benefit_plan_name) > 200 OR length(payor_id) > 200 OR length(payor_name) > 200 OR length(fin_class_c) > 200 OR length(fin_class_name) > 200 OR length(cancel_reason_cmt) > 500 OR length(enc_closed_yn) > 200 THEN 'too_long' END AS reason
  FROM appointment_drops
),
ok AS (SELECT * EXCLUDE (reason) FROM tagged WHERE reason IS NULL),
vers AS (SELECT DISTINCT * FROM ok),
keys AS (SELECT source_file, csn, count(*) AS n_versions FROM vers GROUP BY ALL),
accepted AS (
  SELECT v.* FROM vers v JOIN keys k ON k.source_file = v.source_file AND k.csn = v.csn WHERE k.n_versions = 1
),
first_file AS (SELECT csn, min(source_file) AS f FROM accepted GROUP BY csn)
SELECT CASE WHEN a.source_file = ff.f THEN 'INSERT' ELSE 'UPDATE' END AS action, a.csn AS src_csn,
  CAST(strptime(regexp_extract(a.source_file, '(\d{8})', 1), '%Y%m%d') AS DATE) AS src_import_date,
  a.source_file AS file_name
FROM accepted a JOIN first_file ff ON ff.csn = a.csn
