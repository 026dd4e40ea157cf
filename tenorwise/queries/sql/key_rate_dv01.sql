-- uses: key_rate_moves as moves, repriced
SELECT portfolio_id, curve_id, move AS tenor, -sum(total_pnl) AS key_rate_dv01
FROM repriced
GROUP BY ALL
