-- The headline shift of each of two runs, on the base curves of both.
-- uses: calibrate_scenarios
WITH headline AS (
    SELECT *, curve_id[11:] AS curve FROM calibrate_scenarios
    WHERE pc = 1 AND shock_type = '2-sigma'
    QUALIFY count(*) OVER (PARTITION BY curve, tenor) = 2
)
SELECT a.curve_id, if(b.curve_id LIKE '2024%', 'old', 'new') AS move, tenor, b.shift_bps
FROM headline AS a JOIN headline AS b USING (curve, tenor)
