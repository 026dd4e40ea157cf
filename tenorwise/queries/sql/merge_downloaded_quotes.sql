-- uses: current_quotes, load_quote_files
SELECT curve_id, tenor, obs_date, held.yield_pct AS old_yield_pct,
       coalesce(fresh.yield_pct, held.yield_pct) AS yield_pct,
       CASE WHEN held.quote_id IS NULL THEN 'inserted'
            WHEN fresh.yield_pct IS NOT NULL AND fresh.yield_pct IS DISTINCT FROM held.yield_pct
            THEN 'updated' ELSE 'kept' END AS outcome
FROM current_quotes AS held FULL JOIN load_quote_files AS fresh USING (curve_id, tenor, obs_date)
