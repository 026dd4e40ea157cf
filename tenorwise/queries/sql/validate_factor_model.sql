-- uses: actual_and_model_moves as moves, repriced
WITH days AS (
    SELECT portfolio_id, sum(total_pnl) FILTER (NOT move.is_model) AS actual,
           sum(total_pnl) FILTER (move.is_model) AS model
    FROM repriced GROUP BY portfolio_id, move.day
)
SELECT portfolio_id, count(*) AS date_count, stddev(actual) AS actual_sigma,
       stddev(model) AS model_sigma, stddev(actual - model) AS miss_sigma,
       if(actual_sigma > 0.01, 1 - (miss_sigma / actual_sigma) ** 2, NULL) AS explained_share,
       if(actual_sigma > 0.01 AND model_sigma > 0.01, corr(actual, model), NULL) AS correlation,
       max(model - actual) AS worst_miss
FROM days
GROUP BY portfolio_id
