-- uses: tail_dates
WITH losses AS (
    SELECT position_id, -sum(total_pnl / tail_count) AS loss
    FROM repriced AS r JOIN tail_dates AS t ON r.portfolio_id = t.portfolio_id AND move = obs_date
    GROUP BY ALL
)
SELECT position_id, portfolio_id, coalesce(loss, 0) AS contribution
FROM valued SEMI JOIN tail_dates USING (portfolio_id) LEFT JOIN losses USING (position_id)
