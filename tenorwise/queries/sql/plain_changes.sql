-- Each clean yield less that of the clean date before.
-- uses: clean_yield_curves
SELECT curve_id, obs_date, tenor,
       yield_pct - lag(yield_pct) OVER history AS change_pct
FROM clean_yield_curves
WINDOW history AS (PARTITION BY curve_id, tenor ORDER BY obs_date)
QUALIFY change_pct IS NOT NULL
