-- uses: key_rate_dv01, calibrate_scenarios
SELECT portfolio_id, curve_id,
       -sum(key_rate_dv01 * shift_bps) FILTER (pc = 1) AS level_exposure,
       -sum(key_rate_dv01 * shift_bps) FILTER (pc = 2) AS slope_exposure,
       -sum(key_rate_dv01 * shift_bps) FILTER (pc = 3) AS curvature_exposure,
       sqrt(level_exposure ** 2 + slope_exposure ** 2 + curvature_exposure ** 2) AS sigma_pnl,
       2.326348 * sigma_pnl AS var_99
FROM key_rate_dv01 JOIN calibrate_scenarios USING (curve_id, tenor)
WHERE shock_type = '1-sigma'
GROUP BY portfolio_id, curve_id
