-- Charge line ids that occur more than once.
SELECT charge_line_id, count(*)::BIGINT AS n_copies,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM charges d WHERE d.charge_line_id = c.charge_line_id))::BIGINT AS n_variants
FROM charges c GROUP BY charge_line_id HAVING count(*) > 1
