-- uses: last_day_parts_undone as moves, repriced
SELECT portfolio_id, curve_id, base_date,
       -sum(total_pnl) FILTER (move = 0) AS day_pnl,
       -sum(total_pnl) FILTER (move = 1) AS level_pnl,
       -sum(total_pnl) FILTER (move = 2) AS slope_pnl,
       -sum(total_pnl) FILTER (move = 3) AS curvature_pnl,
       day_pnl - level_pnl - slope_pnl - curvature_pnl AS unexplained_pnl
FROM repriced JOIN valued USING (position_id, portfolio_id, curve_id)
GROUP BY portfolio_id, curve_id, base_date
