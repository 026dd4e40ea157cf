-- Per tenor, the move that raises it alone by one basis point.
-- uses: base_curves
SELECT curve_id, a.tenor AS move, b.tenor, (a.tenor = b.tenor)::INT AS shift_bps
FROM base_curves AS a JOIN base_curves AS b USING (curve_id)
