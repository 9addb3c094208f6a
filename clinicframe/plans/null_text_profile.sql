-- Per text column of the feed: null, text NULL, blank and filled counts.
SELECT 'mrn' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE mrn IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(mrn)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(mrn, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE mrn IS NOT NULL AND upper(trim(mrn)) <> 'NULL' AND NOT regexp_full_match(mrn, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'csn' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE csn IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(csn)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(csn, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE csn IS NOT NULL AND upper(trim(csn)) <> 'NULL' AND NOT regexp_full_match(csn, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'prc_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE prc_name IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(prc_name)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(prc_name, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE prc_name IS NOT NULL AND upper(trim(prc_name)) <> 'NULL' AND NOT regexp_full_match(prc_name, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'department_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE department_name IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(department_name)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(department_name, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE department_name IS NOT NULL AND upper(trim(department_name)) <> 'NULL' AND NOT regexp_full_match(department_name, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'dept_specialty_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE dept_specialty_name IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(dept_specialty_name)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(dept_specialty_name, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE dept_specialty_name IS NOT NULL AND upper(trim(dept_specialty_name)) <> 'NULL' AND NOT regexp_full_match(dept_specialty_name, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'center_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE center_name IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(center_name)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(center_name, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE center_name IS NOT NULL AND upper(trim(center_name)) <> 'NULL' AND NOT regexp_full_match(center_name, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'enc_type_c' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE enc_type_c IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(enc_type_c)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(enc_type_c, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE enc_type_c IS NOT NULL AND upper(trim(enc_type_c)) <> 'NULL' AND NOT regexp_full_match(enc_type_c, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'enc_type_title' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE enc_type_title IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(enc_type_title)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(enc_type_title, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE enc_type_title IS NOT NULL AND upper(trim(enc_type_title)) <> 'NULL' AND NOT regexp_full_match(enc_type_title, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'age' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE age IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(age)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(age, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE age IS NOT NULL AND upper(trim(age)) <> 'NULL' AND NOT regexp_full_match(age, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'pcp_prov_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE pcp_prov_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(pcp_prov_id)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(pcp_prov_id, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE pcp_prov_id IS NOT NULL AND upper(trim(pcp_prov_id)) <> 'NULL' AND NOT regexp_full_match(pcp_prov_id, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'pcp_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE pcp_name IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(pcp_name)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(pcp_name, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE pcp_name IS NOT NULL AND upper(trim(pcp_name)) <> 'NULL' AND NOT regexp_full_match(pcp_name, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'pcp_type' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE pcp_type IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(pcp_type)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(pcp_type, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE pcp_type IS NOT NULL AND upper(trim(pcp_type)) <> 'NULL' AND NOT regexp_full_match(pcp_type, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'visit_provider_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE visit_provider_name IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(visit_provider_name)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(visit_provider_name, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE visit_provider_name IS NOT NULL AND upper(trim(visit_provider_name)) <> 'NULL' AND NOT regexp_full_match(visit_provider_name, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'visit_provider_type' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE visit_provider_type IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(visit_provider_type)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(visit_provider_type, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE visit_provider_type IS NOT NULL AND upper(trim(visit_provider_type)) <> 'NULL' AND NOT regexp_full_match(visit_provider_type, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'visit_prov_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE visit_prov_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(visit_prov_id)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(visit_prov_id, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE visit_prov_id IS NOT NULL AND upper(trim(visit_prov_id)) <> 'NULL' AND NOT regexp_full_match(visit_prov_id, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'bp_systolic' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE bp_systolic IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(bp_systolic)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(bp_systolic, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE bp_systolic IS NOT NULL AND upper(trim(bp_systolic)) <> 'NULL' AND NOT regexp_full_match(bp_systolic, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'bp_diastolic' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE bp_diastolic IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(bp_diastolic)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(bp_diastolic, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE bp_diastolic IS NOT NULL AND upper(trim(bp_diastolic)) <> 'NULL' AND NOT regexp_full_match(bp_diastolic, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'temperature' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE temperature IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(temperature)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(temperature, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE temperature IS NOT NULL AND upper(trim(temperature)) <> 'NULL' AND NOT regexp_full_match(temperature, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'pulse' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE pulse IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(pulse)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(pulse, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE pulse IS NOT NULL AND upper(trim(pulse)) <> 'NULL' AND NOT regexp_full_match(pulse, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'weight' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE weight IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(weight)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(weight, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE weight IS NOT NULL AND upper(trim(weight)) <> 'NULL' AND NOT regexp_full_match(weight, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'height' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE height IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(height)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(height, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE height IS NOT NULL AND upper(trim(height)) <> 'NULL' AND NOT regexp_full_match(height, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'respirations' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE respirations IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(respirations)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(respirations, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE respirations IS NOT NULL AND upper(trim(respirations)) <> 'NULL' AND NOT regexp_full_match(respirations, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'bmi' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE bmi IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(bmi)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(bmi, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE bmi IS NOT NULL AND upper(trim(bmi)) <> 'NULL' AND NOT regexp_full_match(bmi, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'appt_status' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE appt_status IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(appt_status)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(appt_status, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE appt_status IS NOT NULL AND upper(trim(appt_status)) <> 'NULL' AND NOT regexp_full_match(appt_status, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'days_to_appt' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE days_to_appt IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(days_to_appt)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(days_to_appt, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE days_to_appt IS NOT NULL AND upper(trim(days_to_appt)) <> 'NULL' AND NOT regexp_full_match(days_to_appt, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'appt_length' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE appt_length IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(appt_length)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(appt_length, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE appt_length IS NOT NULL AND upper(trim(appt_length)) <> 'NULL' AND NOT regexp_full_match(appt_length, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'cancel_reason' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE cancel_reason IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(cancel_reason)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(cancel_reason, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE cancel_reason IS NOT NULL AND upper(trim(cancel_reason)) <> 'NULL' AND NOT regexp_full_match(cancel_reason, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'benefit_plan_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE benefit_plan_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(benefit_plan_id)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(benefit_plan_id, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE benefit_plan_id IS NOT NULL AND upper(trim(benefit_plan_id)) <> 'NULL' AND NOT regexp_full_match(benefit_plan_id, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'benefit_plan_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE benefit_plan_name IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(benefit_plan_name)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(benefit_plan_name, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE benefit_plan_name IS NOT NULL AND upper(trim(benefit_plan_name)) <> 'NULL' AND NOT regexp_full_match(benefit_plan_name, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'payor_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE payor_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(payor_id)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(payor_id, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE payor_id IS NOT NULL AND upper(trim(payor_id)) <> 'NULL' AND NOT regexp_full_match(payor_id, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'payor_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE payor_name IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(payor_name)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(payor_name, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE payor_name IS NOT NULL AND upper(trim(payor_name)) <> 'NULL' AND NOT regexp_full_match(payor_name, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'fin_class_c' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE fin_class_c IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(fin_class_c)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(fin_class_c, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE fin_class_c IS NOT NULL AND upper(trim(fin_class_c)) <> 'NULL' AND NOT regexp_full_match(fin_class_c, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'fin_class_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE fin_class_name IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(fin_class_name)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(fin_class_name, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE fin_class_name IS NOT NULL AND upper(trim(fin_class_name)) <> 'NULL' AND NOT regexp_full_match(fin_class_name, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'cancel_reason_cmt' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE cancel_reason_cmt IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(cancel_reason_cmt)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(cancel_reason_cmt, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE cancel_reason_cmt IS NOT NULL AND upper(trim(cancel_reason_cmt)) <> 'NULL' AND NOT regexp_full_match(cancel_reason_cmt, '\s*'))::BIGINT AS n_filled FROM appointment_drops
UNION ALL
SELECT 'enc_closed_yn' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE enc_closed_yn IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE upper(trim(enc_closed_yn)) = 'NULL')::BIGINT AS n_null_text, count(*) FILTER (WHERE regexp_full_match(enc_closed_yn, '\s*'))::BIGINT AS n_blank, count(*) FILTER (WHERE enc_closed_yn IS NOT NULL AND upper(trim(enc_closed_yn)) <> 'NULL' AND NOT regexp_full_match(enc_closed_yn, '\s*'))::BIGINT AS n_filled FROM appointment_drops
