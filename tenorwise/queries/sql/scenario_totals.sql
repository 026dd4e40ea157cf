-- Unrounded results per portfolio, curve and scenario.
-- uses: reprice_scenarios
SELECT portfolio_id, curve_id, pc, shock_type, base_date, count(*) AS position_count,
       sum(total_pnl) AS total_pnl, sum(duration_pnl) AS duration_pnl,
       sum(convexity_pnl) AS convexity_pnl
FROM reprice_scenarios JOIN valued USING (position_id, portfolio_id, curve_id)
GROUP BY ALL
