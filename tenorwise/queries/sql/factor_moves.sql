-- The calibrated scenarios as moves.
-- uses: calibrate_scenarios
SELECT curve_id, struct_pack(pc, shock_ord, shock_type) AS move, tenor, shift_bps
FROM calibrate_scenarios
