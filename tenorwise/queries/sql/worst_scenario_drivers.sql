-- uses: factor_moves as moves, repriced
WITH near_worst AS (
    SELECT portfolio_id, curve_id, move, sum(total_pnl) AS scenario_pnl
    FROM repriced GROUP BY portfolio_id, curve_id, move
    QUALIFY scenario_pnl <= min(scenario_pnl) OVER (PARTITION BY portfolio_id, curve_id) + 0.01
), worst AS (
    SELECT * FROM near_worst
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, curve_id ORDER BY move) = 1
)
SELECT portfolio_id, curve_id,
       row_number() OVER (PARTITION BY portfolio_id, curve_id
                          ORDER BY total_pnl, position_id)::INT AS place,
       move.pc, move.shock_type, scenario_pnl, position_id, total_pnl
FROM worst JOIN repriced USING (portfolio_id, curve_id, move)
WHERE scenario_pnl < -0.01 AND total_pnl < -0.01
QUALIFY place <= 5
