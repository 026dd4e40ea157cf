-- uses: reprice_scenarios
SELECT position_id, portfolio_id, curve_id, instrument,
       round_even(delta_yield_bps, 2) AS delta_yield_bps, round_even(total_pnl, 0) AS total_pnl,
       round_even(duration_pnl, 0) AS duration_pnl, round_even(convexity_pnl, 0) AS convexity_pnl
FROM reprice_scenarios JOIN book USING (position_id, portfolio_id, curve_id)
WHERE pc = 1 AND shock_type = '2-sigma'
