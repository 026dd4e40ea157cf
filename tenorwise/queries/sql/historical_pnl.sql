-- uses: daily_moves as moves, repriced
SELECT portfolio_id, move AS obs_date, count(*) AS position_count, sum(total_pnl) AS total_pnl
FROM repriced
GROUP BY ALL
