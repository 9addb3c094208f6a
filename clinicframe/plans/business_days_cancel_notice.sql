-- Business days of notice between each cancellation and its appointment (direct calendar count).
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
last AS (SELECT *, row_number() OVER (PARTITION BY csn ORDER BY source_file DESC) AS k FROM accepted),
final AS (SELECT CASE WHEN upper(rtrim(mrn)) = 'NULL' THEN NULL ELSE mrn END AS mrn, CASE WHEN upper(rtrim(csn)) = 'NULL' THEN NULL ELSE csn END AS csn, CASE WHEN upper(rtrim(prc_name)) = 'NULL' THEN NULL ELSE prc_name END AS prc_name, CASE WHEN upper(rtrim(department_name)) = 'NULL' THEN NULL ELSE department_name END AS department_name, CASE WHEN upper(rtrim(dept_specialty_name)) = 'NULL' THEN NULL ELSE dept_specialty_name END AS dept_specialty_name, CASE WHEN upper(rtrim(center_name)) = 'NULL' THEN NULL ELSE center_name END AS center_name, CASE WHEN upper(rtrim(enc_type_c)) = 'NULL' THEN NULL ELSE enc_type_c END AS enc_type_c, CASE WHEN upper(rtrim(enc_type_title)) = 'NULL' THEN NULL ELSE enc_type_title END AS enc_type_title, CASE WHEN upper(rtrim(age)) = 'NULL' THEN NULL ELSE age END AS age, CASE WHEN upper(rtrim(pcp_prov_id)) = 'NULL' THEN NULL ELSE pcp_prov_id END AS pcp_prov_id, CASE WHEN upper(rtrim(pcp_name)) = 'NULL' THEN NULL ELSE pcp_name END AS pcp_name, CASE WHEN upper(rtrim(pcp_type)) = 'NULL' THEN NULL ELSE pcp_type END AS pcp_type, CASE WHEN upper(rtrim(visit_provider_name)) = 'NULL' THEN NULL ELSE visit_provider_name END AS visit_provider_name, CASE WHEN upper(rtrim(visit_provider_type)) = 'NULL' THEN NULL ELSE visit_provider_type END AS visit_provider_type, CASE WHEN upper(rtrim(visit_prov_id)) = 'NULL' THEN NULL ELSE visit_prov_id END AS visit_prov_id, CASE WHEN upper(rtrim(bp_systolic)) = 'NULL' THEN NULL ELSE bp_systolic END AS bp_systolic, CASE WHEN upper(rtrim(bp_diastolic)) = 'NULL' THEN NULL ELSE bp_diastolic END AS bp_diastolic, CASE WHEN upper(rtrim(temperature)) = 'NULL' THEN NULL ELSE temperature END AS temperature, CASE WHEN upper(rtrim(pulse)) = 'NULL' THEN NULL ELSE pulse END AS pulse, CASE WHEN upper(rtrim(weight)) = 'NULL' THEN NULL ELSE weight END AS weight, CASE WHEN upper(rtrim(height)) = 'NULL' THEN NULL ELSE height END AS height, CASE WHEN upper(rtrim(respirations)) = 'NULL' THEN NULL ELSE respirations END AS respirations, CASE WHEN upper(rtrim(bmi)) = 'NULL' THEN NULL ELSE bmi END AS bmi, CASE WHEN upper(rtrim(appt_status)) = 'NULL' THEN NULL ELSE appt_status END AS appt_status, CASE WHEN upper(rtrim(days_to_appt)) = 'NULL' THEN NULL ELSE days_to_appt END AS days_to_appt, appt_time, CASE WHEN upper(rtrim(appt_length)) = 'NULL' THEN NULL ELSE appt_length END AS appt_length, appt_made_date, CASE WHEN upper(rtrim(cancel_reason)) = 'NULL' THEN NULL ELSE cancel_reason END AS cancel_reason, CASE WHEN upper(rtrim(replace(benefit_plan_id, '.0', ''))) = 'NULL' THEN NULL ELSE replace(benefit_plan_id, '.0', '') END AS benefit_plan_id, CASE WHEN upper(rtrim(benefit_plan_name)) = 'NULL' THEN NULL ELSE benefit_plan_name END AS benefit_plan_name, CASE WHEN upper(rtrim(replace(payor_id, '.0', ''))) = 'NULL' THEN NULL ELSE replace(payor_id, '.0', '') END AS payor_id, CASE WHEN upper(rtrim(payor_name)) = 'NULL' THEN NULL ELSE payor_name END AS payor_name, CASE WHEN upper(rtrim(fin_class_c)) = 'NULL' THEN NULL ELSE fin_class_c END AS fin_class_c, CASE WHEN upper(rtrim(fin_class_name)) = 'NULL' THEN NULL ELSE fin_class_name END AS fin_class_name, appt_conf_inst, CASE WHEN upper(rtrim(cancel_reason_cmt)) = 'NULL' THEN NULL ELSE cancel_reason_cmt END AS cancel_reason_cmt, appt_canc_dttm, data_import_date, signin_dttm, begin_checkin_dttm, checkin_dttm, roomed_dttm, nurse_leave_dttm, phys_enter_dttm, visit_end_dttm, checkout_dttm, appt_conf_dttm, appt_arrival_dttm, CASE WHEN upper(rtrim(enc_closed_yn)) = 'NULL' THEN NULL ELSE enc_closed_yn END AS enc_closed_yn, enc_close_date FROM last WHERE k = 1)
SELECT f.csn, f.appt_canc_dttm, f.appt_time, (SELECT sum(CASE WHEN d.isbusinessday THEN 1 ELSE 0 END) FROM dim_date d
      WHERE CAST(d.date AS TIMESTAMP) >= f.appt_canc_dttm AND CAST(d.date AS TIMESTAMP) < f.appt_time)::INTEGER AS notice_business_days
FROM final f WHERE lower(rtrim(f.appt_status)) = 'canceled'
