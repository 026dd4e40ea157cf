-- Every tenor on every date with at least seven yields, and its last real quote so far.
-- uses: current_quotes
WITH kept AS (
    SELECT curve_id, obs_date, row_number() OVER (PARTITION BY curve_id ORDER BY obs_date) AS step
    FROM current_quotes GROUP BY curve_id, obs_date HAVING count(yield_pct) >= 7
), cells AS (
    SELECT *, unnest((SELECT list(tenor) FROM tenors)) AS tenor FROM kept
)
SELECT curve_id, obs_date, tenor, step, yield_pct,
       max(CASE WHEN yield_pct IS NOT NULL THEN step END) OVER so_far AS quoted_step,
       last_value(yield_pct IGNORE NULLS) OVER so_far AS last_yield_pct
FROM cells LEFT JOIN current_quotes USING (curve_id, obs_date, tenor)
WINDOW so_far AS (PARTITION BY curve_id, tenor ORDER BY obs_date)
