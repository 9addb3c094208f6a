-- Distinct orders per fiscal month by type.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM order_set_events)
SELECT fiscal_year, fiscal_period,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'back office lab')::BIGINT AS back_office_lab,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'imaging')::BIGINT AS imaging,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'lab')::BIGINT AS lab,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'medications')::BIGINT AS medications,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'micro')::BIGINT AS micro,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'procedures')::BIGINT AS procedures,
  count(*) FILTER (WHERE lower(rtrim(order_type)) = 'referral')::BIGINT AS referral,
  count(*) FILTER (WHERE lower(rtrim(order_type)) IS NULL OR lower(rtrim(order_type)) NOT IN ('back office lab', 'imaging', 'lab', 'medications', 'micro', 'procedures', 'referral'))::BIGINT AS other_types,
  count(*)::BIGINT AS n_orders
FROM o GROUP BY ALL
