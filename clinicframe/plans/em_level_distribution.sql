-- Office E/M code levels per visit provider and service year.
WITH l AS (
  SELECT DISTINCT ON (charge_line_id) pat_enc_csn_id, orig_service_date, CAST(right(rtrim(cpt_code), 1) AS INTEGER) AS lvl
  FROM charges
  WHERE rtrim(cpt_code) IN ('99201','99202','99203','99204','99205','99211','99212','99213','99214','99215')
)
SELECT a.visit_prov_id, year(l.orig_service_date)::INTEGER AS service_year,
  count(*) FILTER (WHERE lvl = 1)::BIGINT AS level_1,
  count(*) FILTER (WHERE lvl = 2)::BIGINT AS level_2,
  count(*) FILTER (WHERE lvl = 3)::BIGINT AS level_3,
  count(*) FILTER (WHERE lvl = 4)::BIGINT AS level_4,
  count(*) FILTER (WHERE lvl = 5)::BIGINT AS level_5,
  count(*)::BIGINT AS n_lines
FROM l LEFT JOIN appointments a ON a.csn = l.pat_enc_csn_id
GROUP BY ALL
