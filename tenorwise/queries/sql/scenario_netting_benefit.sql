-- uses: stress_pnl
WITH RECURSIVE members AS (
    SELECT portfolio_id AS head, portfolio_id FROM portfolios
    UNION
    SELECT head, child.portfolio_id
    FROM members JOIN portfolios AS child ON child.parent_id = members.portfolio_id
), results AS (
    SELECT head, scenario, portfolio_id AS member,
           greatest(0, -total_pnl) AS loss, max(loss) OVER family AS most_lost,
           greatest(0, total_pnl) AS gain, max(gain) OVER family AS most_gained
    FROM members JOIN stress_pnl USING (portfolio_id)
    WINDOW family AS (PARTITION BY head, scenario)
)
SELECT head AS portfolio_id, scenario, count(*) AS member_count,
       sum(loss) AS gross_loss, sum(gain) AS gross_gain,
       least(gross_loss, gross_gain) AS netting_benefit, gross_loss - netting_benefit AS net_loss,
       min(member) FILTER (most_lost > 0.01 AND most_lost - loss <= 0.01) AS top_loss_id,
       max(loss) AS top_loss,
       min(member) FILTER (most_gained > 0.01 AND most_gained - gain <= 0.01) AS top_gain_id,
       max(gain) AS top_gain
FROM results
GROUP BY head, scenario
