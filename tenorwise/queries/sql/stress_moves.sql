-- The hand-written scenarios on every tenor of every base curve.
-- uses: base_curves
SELECT curve_id, scenario AS move, tenor, if(isfinite(shift_bps), shift_bps, 0) AS shift_bps
FROM (SELECT *, unnest((SELECT list(DISTINCT scenario) FROM stress_shifts)) AS scenario
      FROM base_curves)
LEFT JOIN stress_shifts USING (scenario, tenor)
