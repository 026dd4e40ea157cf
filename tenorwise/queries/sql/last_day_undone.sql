-- The move from each base curve back to the clean date before it.
-- uses: clean_yield_curves
SELECT curve_id, tenor, lag(obs_date) OVER history AS move,
       100 * (lag(yield_pct) OVER history - yield_pct) AS shift_bps
FROM clean_yield_curves
WINDOW history AS (PARTITION BY curve_id, tenor ORDER BY obs_date)
QUALIFY lead(obs_date) OVER history IS NULL AND move IS NOT NULL
