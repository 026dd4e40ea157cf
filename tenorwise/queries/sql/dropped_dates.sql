-- uses: kept_cells
WITH dates AS (
    SELECT curve_id, obs_date, count(yield_pct)::INT AS quoted_count,
           unnest((SELECT list(tenor) FROM tenors)) AS tenor
    FROM current_quotes GROUP BY curve_id, obs_date
)
SELECT curve_id, obs_date, if(quoted_count < 7, 'thin', 'incomplete') AS reason, quoted_count,
       string_agg(tenor, ',' ORDER BY tenor_ord) AS lacking_tenors
FROM dates JOIN tenors USING (tenor)
LEFT JOIN current_quotes AS q USING (curve_id, obs_date, tenor)
LEFT JOIN kept_cells USING (curve_id, obs_date, tenor)
WHERE q.yield_pct IS NULL AND (step - quoted_step <= 3) IS NOT TRUE
GROUP BY ALL
