-- Monthly new-patient access metrics.
WITH ch AS (
  SELECT c.pat_enc_csn_id, rtrim(c.cpt_code) AS cpt_code, p.proc_name AS procedure,
    CASE WHEN rtrim(c.cpt_code) IN ('99201','99202','99203','99204','99205','99241','99242','99243','99244','99245','99381','99382','99383','99384','99385','99386','99387','92002','92004') THEN 'new_patient' ELSE 'follow_up' END AS patient_status
  FROM charges c LEFT JOIN procedure_catalog p ON p.proc_id = c.proc_id
  WHERE year(c.orig_service_date) > 2021 AND rtrim(c.cpt_code) IN ('99201','99202','99203','99204','99205','99241','99242','99243','99244','99245','99381','99382','99383','99384','99385','99386','99387','92002','92004', '99211','99212','99213','99214','99215','99391','99392','99393','99394','99395','99396','99397','99421','99422','99423','99441','99442','99443','99495','99496','99024','92012','92014')
),
joined AS (
  SELECT ch.*, a.mrn, a.department_name, a.activity_name, a.subdivision_name, a.provider_specialty,
    d.month_start, year(a.appt_time) AS cal_year_of_time, d.calendar_year AS d_year, d.calendar_quarter_of_year AS d_q,
    a.appt_made_date, a.appt_time, a.appt_date, a.days_to_appt,
    row_number() OVER (PARTITION BY ch.pat_enc_csn_id
      ORDER BY (ch.patient_status = 'new_patient') DESC, ch.cpt_code ASC, ch.procedure ASC NULLS LAST) AS rn
  FROM ch JOIN appointments a ON a.csn = ch.pat_enc_csn_id JOIN dim_date d ON d.date = a.appt_date
),
enc AS (
  SELECT pat_enc_csn_id, mrn, patient_status, cpt_code, procedure, department_name, activity_name, subdivision_name,
    provider_specialty, month_start, cal_year_of_time::INTEGER AS calendar_year,
    CAST(d_year AS VARCHAR) || '_Q' || CAST(d_q AS VARCHAR) AS year_quarter,
    appt_made_date, appt_time, appt_date, strftime(month_start, '%Y_%m') AS year_month, days_to_appt,
    CASE WHEN CASE WHEN regexp_full_match(trim(days_to_appt), '[+-]?[0-9]+') THEN try_cast(trim(days_to_appt) AS INTEGER) END > 10 THEN 'over 10' ELSE '10 or less' END AS appt_tat
  FROM joined WHERE rn = 1
),
g AS (
  SELECT year_month, min(month_start) AS month_end,
    nullif(count(*) FILTER (WHERE patient_status = 'new_patient' AND appt_tat = '10 or less'), 0) AS w,
    nullif(count(*) FILTER (WHERE patient_status = 'new_patient' AND appt_tat = 'over 10'), 0) AS o,
    nullif(count(*) FILTER (WHERE patient_status = 'new_patient'), 0) AS n,
    nullif(count(*) FILTER (WHERE patient_status = 'follow_up'), 0) AS f,
    quantile_cont(CASE WHEN regexp_full_match(trim(days_to_appt), '[+-]?[0-9]+') THEN try_cast(trim(days_to_appt) AS INTEGER) END, 0.5) FILTER (WHERE patient_status = 'new_patient') AS med
  FROM enc GROUP BY year_month
)
SELECT year_month, month_end, w::BIGINT AS within_10, o::BIGINT AS over_10, (w + o)::BIGINT AS new_pt_total,
  CAST((sign(w) * ((2 * abs(w) * 1000 + (w + o)) // (2 * (w + o)))) / 1000.0 AS DECIMAL(5,3)) AS new_pt_within_ten,
  n::BIGINT AS new_patient, f::BIGINT AS follow_up, (n + f)::BIGINT AS pt_total,
  CAST((sign(n) * ((2 * abs(n) * 1000 + (n + f)) // (2 * (n + f)))) / 1000.0 AS DECIMAL(5,3)) AS new_pt_ratio,
  med::DOUBLE AS median_new_pt_days_to_appt
FROM g WHERE n IS NOT NULL
