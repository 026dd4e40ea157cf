-- The moves that undo each fitted curve's last change as a whole (0), and each factor's part of it.
-- uses: factor_scores, base_curves
SELECT DISTINCT curve_id, tenor, unnest([0, pc]) AS move,
       -100 * unnest([change_pct, score * loading * scale]) AS shift_bps
FROM base_curves JOIN daily_changes USING (curve_id, obs_date, tenor)
JOIN factor_scores USING (curve_id, obs_date) JOIN fit_curve_factors USING (curve_id, pc, tenor)
