-- uses: load_quote_files
SELECT curve_id, obs_date, count(*)::INT AS series_count, count(yield_pct)::INT AS quoted_count,
       count(yield_pct) >= 7 AS usable
FROM load_quote_files
GROUP BY ALL
