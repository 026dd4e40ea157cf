-- uses: last_day_undone as moves, repriced
SELECT portfolio_id, curve_id, base_date, move AS previous_date, count(*) AS position_count,
       sum(price) AS price, sum(dv01) AS dv01, -sum(total_pnl) AS day_pnl
FROM valued LEFT JOIN repriced USING (position_id, portfolio_id, curve_id)
GROUP BY ALL
