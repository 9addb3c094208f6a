-- Per daily file: rows, distinct rows, missing keys, distinct keys and late rows.
SELECT source_file, CAST(strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE) AS file_date, count(*)::BIGINT AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM appointment_drops x WHERE x.source_file = d.source_file))::BIGINT AS n_distinct_rows,
  count(*) FILTER (WHERE csn IS NULL OR regexp_full_match(csn, '\s*') OR upper(rtrim(csn)) = 'NULL')::BIGINT AS n_missing_key,
  count(DISTINCT csn) FILTER (WHERE NOT (csn IS NULL OR regexp_full_match(csn, '\s*') OR upper(rtrim(csn)) = 'NULL'))::BIGINT AS n_distinct_csn,
  count(*) FILTER (WHERE data_import_date < CAST(strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE))::BIGINT AS n_late_rows
FROM appointment_drops d GROUP BY source_file
