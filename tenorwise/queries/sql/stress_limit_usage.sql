-- uses: stress_pnl
WITH worst AS (
    SELECT portfolio_id, min(scenario) AS worst_scenario, greatest(0, -min(total_pnl)) AS worst_loss
    FROM (SELECT * FROM stress_pnl
          QUALIFY total_pnl <= min(total_pnl) OVER (PARTITION BY portfolio_id) + 0.01)
    GROUP BY ALL
), limits AS (
    SELECT portfolio_id, loss_limit FROM portfolios WHERE isfinite(loss_limit) AND loss_limit >= 0
)
SELECT *, worst_loss / nullif(loss_limit, 0) AS limit_usage,
       (worst_loss > loss_limit + 0.01) IS TRUE AS breached
FROM worst LEFT JOIN limits USING (portfolio_id)
