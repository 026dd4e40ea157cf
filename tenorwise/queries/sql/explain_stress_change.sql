-- uses: december_and_now as cutoffs, quotes_by_cutoff as current_quotes
-- uses: both_books as holdings, books_by_cutoff as book, headline_moves as moves, repriced
WITH steps AS (
    SELECT portfolio_id, curve_id[11:] AS curve, total_pnl,
           [curve_id LIKE '9999%', move = 'new', position_id.is_new] AS switched
    FROM repriced
)
SELECT portfolio_id, curve AS curve_id,
       sum(if(switched = [false, false, false], total_pnl, 0)) AS old_pnl,
       sum(if(switched = [true, false, false], total_pnl, 0)) - old_pnl AS curve_effect,
       sum(if(switched = [true, true, false], total_pnl, 0))
           - old_pnl - curve_effect AS model_effect,
       sum(if(switched = [true, true, true], total_pnl, 0))
           - old_pnl - curve_effect - model_effect AS book_effect,
       sum(if(switched = [true, true, true], total_pnl, 0)) AS new_pnl
FROM steps
GROUP BY portfolio_id, curve
