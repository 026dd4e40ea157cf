-- uses: both_books as book, factor_moves as moves, repriced
SELECT portfolio_id, curve_id, move.pc, move.shock_type,
       count(*) FILTER (NOT position_id.is_new) AS old_count,
       count(*) FILTER (position_id.is_new) AS new_count,
       sum(if(position_id.is_new, 0, total_pnl)) AS old_pnl,
       sum(if(position_id.is_new, total_pnl, 0)) AS new_pnl
FROM repriced
LEFT JOIN (SELECT position_id AS touched FROM last_changes) ON touched = position_id.id
GROUP BY ALL
HAVING count(touched) > 0
