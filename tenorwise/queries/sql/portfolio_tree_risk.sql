-- uses: valued
WITH RECURSIVE family AS (
    SELECT portfolio_id AS head, parent_id AS head_parent, portfolio_id FROM portfolios
    UNION
    SELECT head, head_parent, child.portfolio_id
    FROM family JOIN portfolios AS child ON child.parent_id = family.portfolio_id
)
SELECT head AS portfolio_id, count(*) FILTER (portfolio_id = head_parent) > 0 AS in_loop,
       count(DISTINCT portfolio_id) AS portfolio_count, count(position_id) AS position_count,
       coalesce(sum(price), 0) AS price, coalesce(sum(dv01), 0) AS dv01
FROM family LEFT JOIN valued USING (portfolio_id)
GROUP BY head
