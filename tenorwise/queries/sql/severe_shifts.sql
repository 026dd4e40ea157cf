-- The calibrated shifts and those of three sigmas, each as a move named like 1|3-sigma.
-- uses: calibrate_scenarios
SELECT curve_id, pc || '|' || shock_type AS move, tenor, shift_bps FROM calibrate_scenarios
UNION ALL
SELECT curve_id, pc || '|' || replace(shock_type, '1', '3'), tenor, 3 * shift_bps
FROM calibrate_scenarios WHERE shock_type LIKE '%1-sigma'
