-- uses: stress_moves as moves, repriced
SELECT portfolio_id, move AS scenario, count(*) AS position_count, sum(COLUMNS('_pnl$'))
FROM repriced
GROUP BY ALL
