-- uses: historical_var
WITH RECURSIVE members AS (
    SELECT portfolio_id AS head, portfolio_id FROM portfolios
    UNION
    SELECT head, child.portfolio_id
    FROM members JOIN portfolios AS child ON child.parent_id = members.portfolio_id
), days AS (
    SELECT head, sum(total_pnl) AS pnl,
           row_number() OVER (PARTITION BY head ORDER BY sum(total_pnl))
               <= ceil(count(*) OVER (PARTITION BY head) / 40) AS in_tail
    FROM members JOIN historical_pnl USING (portfolio_id)
    GROUP BY head, obs_date
), pooled AS (
    SELECT head AS portfolio_id, count(*) AS date_count, -quantile_cont(pnl, 0.05) AS var_95,
           -quantile_cont(pnl, 0.01) AS var_99, -avg(pnl) FILTER (in_tail) AS shortfall_975,
           -min(pnl) AS worst_loss
    FROM days
    GROUP BY head
), standalone AS (
    SELECT head AS portfolio_id, count(*) AS member_count, sum(var_99) AS standalone_var_99
    FROM members JOIN historical_var USING (portfolio_id)
    GROUP BY head
)
SELECT *, standalone_var_99 - var_99 AS diversification_benefit
FROM pooled JOIN standalone USING (portfolio_id)
