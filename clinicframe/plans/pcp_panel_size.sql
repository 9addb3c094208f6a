-- Patients currently assigned to each primary-care provider.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY pat_mrn_id ORDER BY pcp_report_date DESC, (lower(rtrim(pcp_status)) = 'has pcp') DESC NULLS LAST, cur_pcp_prov_id ASC NULLS LAST, pcp_name ASC NULLS LAST) AS k
  FROM pcp_snapshot
)
SELECT cur_pcp_prov_id, count(*)::BIGINT AS n_patients, max(pcp_report_date) AS latest_report_date
FROM r WHERE k = 1 AND lower(trim(pcp_status)) = 'has pcp' AND cur_pcp_prov_id IS NOT NULL
GROUP BY cur_pcp_prov_id
