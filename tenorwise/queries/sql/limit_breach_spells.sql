-- uses: position_history as book, stress_moves as moves, repriced
WITH held AS (
    SELECT portfolio_id, position_id.since, position_id.until, move, sum(total_pnl) AS pnl
    FROM repriced GROUP BY ALL
), instants AS (
    SELECT DISTINCT portfolio_id, unnest([NULL, since, until]) AS instant FROM held
), totals AS (
    SELECT portfolio_id, instant,
           sum(if((since IS NULL OR since <= instant) AND (until <= instant) IS NOT TRUE, pnl, 0))
           AS total
    FROM instants JOIN held USING (portfolio_id) GROUP BY portfolio_id, instant, move
), states AS (
    SELECT portfolio_id, instant, loss_limit, -min(total) AS loss,
           loss > loss_limit + 0.01 AS breached
    FROM totals JOIN portfolios USING (portfolio_id) WHERE isfinite(loss_limit) AND loss_limit >= 0
    GROUP BY portfolio_id, instant, loss_limit
), runs AS (
    SELECT *, count_if(NOT breached) OVER in_time AS run, lead(instant) OVER in_time AS next,
           row_number() OVER in_time AS step
    FROM states WINDOW in_time AS (PARTITION BY portfolio_id ORDER BY instant NULLS FIRST)
)
SELECT portfolio_id, row_number() OVER (PARTITION BY portfolio_id ORDER BY run)::INT AS spell_no,
       first(instant ORDER BY step) AS started_at, last(next ORDER BY step) AS ended_at,
       loss_limit, max(loss) AS peak_loss
FROM runs WHERE breached
GROUP BY portfolio_id, run, loss_limit
