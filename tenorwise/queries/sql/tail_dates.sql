-- The worst fortieth of each portfolio's dates.
-- uses: historical_pnl
SELECT portfolio_id, obs_date, total_pnl AS tail_pnl,
       ceil(count(*) OVER (PARTITION BY portfolio_id) / 40) AS tail_count
FROM historical_pnl
QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY total_pnl, obs_date) <= tail_count
