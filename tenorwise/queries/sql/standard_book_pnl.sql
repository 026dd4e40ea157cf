-- uses: standard_book as book, reprice_scenarios
SELECT curve_id, pc, shock_type, instrument, base_ytm_pct, dv01, delta_yield_bps, new_price,
       total_pnl, duration_pnl, convexity_pnl, residual_pnl
FROM reprice_scenarios JOIN valued USING (position_id, curve_id)
