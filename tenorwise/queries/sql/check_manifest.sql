SELECT 'absent_file' AS issue, curve_id, tenor, file_name
FROM series_manifest ANTI JOIN quote_files USING (file_name)
UNION ALL
SELECT 'empty_file', curve_id, tenor, file_name
FROM series_manifest JOIN quote_files USING (file_name)
WHERE regexp_full_match(coalesce(csv_text, ''), '[^\n]*(\n[ \r\n]*)?')
UNION ALL
SELECT 'unknown_tenor', curve_id, tenor, file_name
FROM series_manifest ANTI JOIN tenors USING (tenor)
UNION ALL
SELECT 'missing_tenor', curve_id, tenor, NULL
FROM (SELECT DISTINCT curve_id, unnest((SELECT list(tenor) FROM tenors)) AS tenor
      FROM series_manifest)
ANTI JOIN series_manifest USING (curve_id, tenor)
UNION ALL
SELECT 'unlisted_file', NULL, NULL, file_name
FROM quote_files ANTI JOIN series_manifest USING (file_name)
