-- uses: event_moves as moves, repriced
SELECT portfolio_id, move.event_label, move.event_date, count(*) AS position_count,
       min(held) - count(*) AS uncovered_count, sum(total_pnl) AS total_pnl
FROM repriced
JOIN (SELECT portfolio_id, count(*) AS held FROM valued GROUP BY ALL) USING (portfolio_id)
GROUP BY ALL
