-- Charge lines whose encounter is not in the appointment table.
SELECT DISTINCT ON (charge_line_id) charge_line_id, pat_enc_csn_id, cpt_code, orig_service_date, charge_amount
FROM charges c
WHERE NOT EXISTS (SELECT 1 FROM appointments a WHERE a.csn = c.pat_enc_csn_id)
