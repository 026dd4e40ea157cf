-- Each valued position under each move of its curve in the statement that stands in for moves.
-- uses: valued
WITH shifted AS (
    SELECT position_id, curve_id, move, sum(weight * shift_bps) / 1e4 AS dy
    FROM position_weights JOIN moves USING (curve_id, tenor) GROUP BY ALL
)
SELECT position_id, portfolio_id, curve_id, move, dy,
       notional * (list_sum([(if(t > 0, coupon_rate / m, 0) + (t = n)::INT)
                             / pow(1 + (ytm + dy) / m, t) FOR t IN range(n + 1)])
                   - unit_price) AS total_pnl,
       -modified_duration * if(kind = 'swap', notional, price) * dy AS duration_pnl,
       convexity * if(kind = 'swap', notional, price) * dy * dy / 2 AS convexity_pnl
FROM valued JOIN shifted USING (position_id, curve_id)
