-- Billed procedure ids missing from the catalog.
WITH l AS (SELECT DISTINCT ON (charge_line_id) * FROM charges)
SELECT proc_id, count(*)::BIGINT AS n_lines, CAST(sum(charge_amount) AS DECIMAL(22,2)) AS total_amount,
  min(orig_service_date) AS first_service_date
FROM l WHERE NOT EXISTS (SELECT 1 FROM procedure_catalog p WHERE p.proc_id = l.proc_id)
GROUP BY proc_id
