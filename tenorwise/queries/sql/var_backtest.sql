-- uses: historical_pnl
WITH tested AS (
    SELECT *, quantile_cont(total_pnl, 0.01) OVER before - total_pnl AS excess
    FROM historical_pnl
    WINDOW before AS (
        PARTITION BY portfolio_id ORDER BY obs_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER before >= 100
)
SELECT portfolio_id, count(*) AS test_count, count(*) FILTER (excess > 0.01) AS breach_count,
       max(excess) FILTER (excess > 0.01) AS largest_excess,
       max(obs_date) FILTER (excess > 0.01) AS last_breach_date
FROM tested
GROUP BY ALL
