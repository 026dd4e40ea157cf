-- uses: month_ends as cutoffs, quotes_by_cutoff as current_quotes
-- uses: book as holdings, books_by_cutoff as book, factor_moves as moves, repriced
WITH
totals AS (SELECT portfolio_id, curve_id, move, sum(total_pnl) AS pnl FROM repriced GROUP BY ALL),
risk AS (SELECT portfolio_id, curve_id, base_date, sum(dv01) AS dv01 FROM valued GROUP BY ALL)
SELECT (curve_id[:10]::DATE - INTERVAL 1 MONTH)::DATE AS run_month, portfolio_id,
       curve_id[11:] AS curve_id, base_date, dv01, min(pnl) AS worst_pnl
FROM totals JOIN risk USING (portfolio_id, curve_id)
GROUP BY ALL
