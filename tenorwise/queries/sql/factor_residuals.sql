-- uses: factor_scores
SELECT curve_id, obs_date, tenor, 100 * change_pct AS change_bps,
       100 * (mean + scale * sum(score * loading)) AS fitted_bps,
       change_bps - fitted_bps AS residual_bps
FROM plain_changes JOIN scaler USING (curve_id, tenor)
JOIN factor_scores USING (curve_id, obs_date) JOIN fit_curve_factors USING (curve_id, pc, tenor)
GROUP BY curve_id, obs_date, tenor, change_pct, mean, scale
