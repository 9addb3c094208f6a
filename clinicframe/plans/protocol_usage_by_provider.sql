-- Encounters, orders, patients and date range per ordering provider and protocol.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM order_set_events WHERE auth_prov_id IS NOT NULL)
SELECT auth_prov_id, protocol_name, count(DISTINCT pat_enc_csn_id)::BIGINT AS n_encounters,
  count(*)::BIGINT AS n_orders, count(DISTINCT mrn)::BIGINT AS n_patients,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM o GROUP BY ALL
