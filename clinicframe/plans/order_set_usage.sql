-- Orders with a description by type, per encounter and order set.
SELECT patient_name, mrn, pat_enc_csn_id, auth_md_name, auth_prov_id, protocol_name, subdivision_name,
  fiscal_period, fiscal_year, calendar_month_and_year,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'back office lab' AND order_description IS NOT NULL)::BIGINT AS back_office_lab,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'imaging' AND order_description IS NOT NULL)::BIGINT AS imaging,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'lab' AND order_description IS NOT NULL)::BIGINT AS lab,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'medications' AND order_description IS NOT NULL)::BIGINT AS medications,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'micro' AND order_description IS NOT NULL)::BIGINT AS micro,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'procedures' AND order_description IS NOT NULL)::BIGINT AS procedures,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'referral' AND order_description IS NOT NULL)::BIGINT AS referral
FROM order_set_events
GROUP BY patient_name, mrn, pat_enc_csn_id, auth_md_name, auth_prov_id, protocol_name, subdivision_name,
  fiscal_period, fiscal_year, calendar_month_and_year
