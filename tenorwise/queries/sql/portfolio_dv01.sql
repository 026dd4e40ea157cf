-- uses: valued
SELECT portfolio_id, position_id, false AS is_total, instrument, price, dv01, modified_duration
FROM valued
UNION ALL
SELECT portfolio_id, NULL, true, NULL, sum(price), sum(dv01), NULL FROM valued GROUP BY portfolio_id
