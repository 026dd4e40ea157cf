-- uses: calibrate_scenarios, base_curves
SELECT curve_id, pc, shock_type, tenor, tenor_years, yield_pct + shift_bps / 100 AS yield_pct
FROM calibrate_scenarios JOIN base_curves USING (curve_id, tenor)
