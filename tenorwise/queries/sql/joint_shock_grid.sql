-- uses: joint_moves as moves, repriced
SELECT portfolio_id, curve_id, move.level_shock, move.slope_shock,
       sum(total_pnl) FILTER (move.part = 'joint') AS joint_pnl,
       sum(total_pnl) FILTER (move.part <> 'joint') AS additive_pnl,
       joint_pnl - additive_pnl AS interaction_pnl
FROM repriced
GROUP BY 1, 2, 3, 4
