-- Every daily change as a move.
-- uses: plain_changes
SELECT curve_id, obs_date AS move, tenor, 100 * change_pct AS shift_bps FROM plain_changes
