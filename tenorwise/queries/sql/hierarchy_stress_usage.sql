-- uses: stress_pnl, portfolio_tree_risk
WITH RECURSIVE members AS (
    SELECT portfolio_id AS head, portfolio_id FROM portfolios
    UNION
    SELECT head, child.portfolio_id
    FROM members JOIN portfolios AS child ON child.parent_id = members.portfolio_id
), sums AS (
    SELECT head, scenario, sum(total_pnl) AS pnl FROM members JOIN stress_pnl USING (portfolio_id)
    GROUP BY ALL
), worst AS (
    SELECT head AS portfolio_id, min(scenario) AS worst_scenario, min(pnl) AS least_pnl
    FROM (FROM sums QUALIFY pnl <= min(pnl) OVER (PARTITION BY head) + 0.01) GROUP BY ALL
), limits AS (
    SELECT portfolio_id, loss_limit FROM portfolios WHERE isfinite(loss_limit) AND loss_limit >= 0
)
SELECT portfolio_id, portfolio_count, position_count, worst_scenario,
       greatest(0, -least_pnl) AS worst_loss, loss_limit,
       worst_loss / nullif(loss_limit, 0) AS limit_usage,
       (worst_loss > loss_limit + 0.01) IS TRUE AS breached
FROM portfolio_tree_risk LEFT JOIN worst USING (portfolio_id) LEFT JOIN limits USING (portfolio_id)
