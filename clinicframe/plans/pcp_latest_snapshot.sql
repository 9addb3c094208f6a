-- Current primary-care assignment per patient.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY pat_mrn_id ORDER BY pcp_report_date DESC, (lower(rtrim(pcp_status)) = 'has pcp') DESC NULLS LAST, cur_pcp_prov_id ASC NULLS LAST, pcp_name ASC NULLS LAST) AS k
  FROM pcp_snapshot
)
SELECT pat_mrn_id, cur_pcp_prov_id, pcp_name, lower(trim(pcp_status)) AS pcp_status, pcp_report_date FROM r WHERE k = 1
