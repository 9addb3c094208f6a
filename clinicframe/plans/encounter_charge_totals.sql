-- Lines, amount, units, distinct codes and first service date per encounter.
WITH l AS (SELECT DISTINCT ON (charge_line_id) * FROM charges)
SELECT pat_enc_csn_id, count(*)::BIGINT AS n_lines, CAST(sum(charge_amount) AS DECIMAL(22,2)) AS total_amount,
  sum(units)::BIGINT AS total_units, count(DISTINCT rtrim(cpt_code))::BIGINT AS n_codes,
  min(orig_service_date) AS first_service_date
FROM l GROUP BY pat_enc_csn_id
