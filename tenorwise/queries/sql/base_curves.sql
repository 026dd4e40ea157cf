-- uses: clean_yield_curves
SELECT curve_id, tenor, tenor_years, obs_date, yield_pct, filled
FROM clean_yield_curves JOIN tenors USING (tenor)
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY curve_id)
