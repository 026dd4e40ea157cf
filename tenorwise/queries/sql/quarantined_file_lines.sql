-- uses: load_quote_files
SELECT DISTINCT file_name, line_no, line,
       CASE WHEN obs_date IS NULL THEN 'bad_date'
            WHEN l.yield_pct IS NULL AND value_text NOT IN ('', '.', 'NA', 'NaN') THEN 'junk_value'
            WHEN l.yield_pct IS NOT NULL AND q.yield_pct IS NULL THEN 'conflicting_values'
       END AS reason
FROM file_lines AS l LEFT JOIN load_quote_files AS q USING (curve_id, tenor, obs_date)
WHERE reason IS NOT NULL
