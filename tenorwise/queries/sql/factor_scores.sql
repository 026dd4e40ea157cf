-- uses: fit_curve_factors
SELECT curve_id, obs_date, pc, sum(z * loading) AS score
FROM daily_changes JOIN fit_curve_factors USING (curve_id, tenor)
GROUP BY ALL
