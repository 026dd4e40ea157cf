-- uses: december_and_now as cutoffs, quotes_by_cutoff as current_quotes, clean_yield_curves
WITH both_runs AS (
    SELECT curve_id[11:] AS curve, obs_date, tenor,
           max(yield_pct) FILTER (curve_id LIKE '2024%') AS old_yield_pct,
           max(yield_pct) FILTER (curve_id LIKE '9999%') AS new_yield_pct,
           count(DISTINCT filled) AS flags
    FROM clean_yield_curves GROUP BY ALL
)
SELECT curve AS curve_id, obs_date, tenor,
       CASE WHEN old_yield_pct IS NULL THEN 'inserted'
            WHEN new_yield_pct IS NULL THEN 'deleted' ELSE 'updated' END AS outcome,
       old_yield_pct, new_yield_pct
FROM both_runs
WHERE old_yield_pct IS DISTINCT FROM new_yield_pct OR flags = 2
