-- uses: valued
WITH flows AS (
    SELECT portfolio_id, m, ytm, unnest(range(1, n + 1)) AS t,
           notional * coupon_rate / m AS coupon, 0 AS principal FROM valued
    UNION ALL SELECT portfolio_id, m, ytm, n, 0, notional FROM valued
    UNION ALL SELECT portfolio_id, m, ytm, 0, 0, -notional FROM valued WHERE kind = 'swap'
)
SELECT portfolio_id, ceil(t / m)::INT AS year_no, sum(coupon) AS coupon_amount,
       sum(principal) AS principal_amount,
       sum((coupon + principal) / pow(1 + ytm / m, t)) AS present_value
FROM flows
GROUP BY ALL
