-- uses: scenario_totals
SELECT portfolio_id, curve_id, pc, shock_type, position_count, round_even(COLUMNS('_pnl$'), 0)
FROM scenario_totals
