-- uses: kept_cells
SELECT curve_id, tenor, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) AS date_count, last_yield_pct,
       if(quoted_step IS NULL, 0, least(date_count, 3))::INT AS fillable_count
FROM kept_cells
WHERE yield_pct IS NULL
GROUP BY curve_id, tenor, quoted_step, last_yield_pct
