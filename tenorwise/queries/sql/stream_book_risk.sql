-- uses: merge_position_changes as book, valued
SELECT portfolio_id, count(ytm) AS valued_count, count(*) - count(ytm) AS rejected_count,
       coalesce(sum(valued.notional), 0) AS net_notional, coalesce(sum(price), 0) AS price,
       coalesce(sum(dv01), 0) AS dv01
FROM book LEFT JOIN valued USING (position_id, portfolio_id)
GROUP BY ALL
