-- Raw rows imported before the date of their file.
SELECT source_file, csn, data_import_date, CAST(strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE) AS file_date, (CAST(strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE) - data_import_date)::INTEGER AS days_late
FROM appointment_drops WHERE data_import_date < CAST(strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE)
