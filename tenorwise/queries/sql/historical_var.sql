-- uses: tail_dates
SELECT portfolio_id, count(*) AS date_count, -quantile_cont(total_pnl, 0.05) AS var_95,
       -quantile_cont(total_pnl, 0.01) AS var_99, -avg(tail_pnl) AS shortfall_975,
       -min(total_pnl) AS worst_loss
FROM historical_pnl LEFT JOIN tail_dates USING (portfolio_id, obs_date)
GROUP BY ALL
