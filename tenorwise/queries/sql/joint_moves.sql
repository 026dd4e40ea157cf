-- For each cell of the heat map, its level shock, its slope shock and both together.
-- uses: calibrate_scenarios
SELECT curve_id, tenor, unnest([a.shift_bps, b.shift_bps, a.shift_bps + b.shift_bps]) AS shift_bps,
       {'level_shock': a.shock_type, 'slope_shock': b.shock_type,
        'part': unnest(['level', 'slope', 'joint'])} AS move
FROM calibrate_scenarios AS a JOIN calibrate_scenarios AS b USING (curve_id, tenor)
WHERE a.pc = 1 AND b.pc = 2 AND a.shock_ord <= 4 AND b.shock_ord <= 4
