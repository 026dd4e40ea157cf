-- uses: calibrate_scenarios, valued
SELECT 'changes' AS stage, curve_id, obs_date::VARCHAR AS row_label, tenor AS column_label,
       change_pct AS cell_value
FROM plain_changes
UNION ALL SELECT 'loadings', curve_id, pc_label, tenor, loading FROM fit_curve_factors
UNION ALL SELECT 'base_curve', curve_id, tenor, 'yield_pct', yield_pct FROM base_curves
UNION ALL
SELECT 'shifts', curve_id, pc_label || '|' || shock_type, tenor, shift_bps
FROM calibrate_scenarios JOIN fit_curve_factors USING (curve_id, pc, tenor)
UNION ALL
SELECT 'valuations', curve_id, position_id::VARCHAR, unnest(['ytm', 'price', 'dv01']),
       unnest([ytm, price, dv01])
FROM valued
