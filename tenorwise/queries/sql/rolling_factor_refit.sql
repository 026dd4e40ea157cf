-- uses: trailing_windows as model_input, calibrate_scenarios
SELECT curve_id[11:] AS curve_id, curve_id[:10]::DATE AS as_of_date, pc, tenor, loading,
       variance_ratio, shift_bps AS sigma_shift_bps
FROM fit_curve_factors JOIN calibrate_scenarios USING (curve_id, pc, tenor)
WHERE shock_type = '1-sigma'
