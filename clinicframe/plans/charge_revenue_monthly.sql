-- Lines, encounters and amount per service month and visit-code class.
WITH l AS (SELECT DISTINCT ON (charge_line_id) * FROM charges WHERE orig_service_date IS NOT NULL)
SELECT CAST(date_trunc('month', orig_service_date) AS DATE) AS service_month,
  CASE WHEN rtrim(cpt_code) IN ('99201','99202','99203','99204','99205','99241','99242','99243','99244','99245','99381','99382','99383','99384','99385','99386','99387','92002','92004') THEN 'new_patient' WHEN rtrim(cpt_code) IN ('99211','99212','99213','99214','99215','99391','99392','99393','99394','99395','99396','99397','99421','99422','99423','99441','99442','99443','99495','99496','99024','92012','92014') THEN 'follow_up' ELSE 'other' END AS code_class,
  count(*)::BIGINT AS n_lines, count(DISTINCT pat_enc_csn_id)::BIGINT AS n_encounters,
  CAST(sum(charge_amount) AS DECIMAL(22,2)) AS total_amount
FROM l GROUP BY ALL
