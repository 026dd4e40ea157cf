-- uses: valued
WITH later AS (
    SELECT position_id, sum((1 + (aged - knot) * slope) * yield_pct) / 100 AS rolled_ytm
    FROM (SELECT *, greatest(maturity_years - 1, 0) AS aged FROM valued)
    JOIN tenor_spans ON aged >= from_years AND aged < to_years
    JOIN base_curves USING (curve_id, tenor)
    GROUP BY ALL
), aged AS (
    SELECT *, least(n, m) AS k,
           [list_sum([(if(t > 0, coupon_rate / m, 0) + (t = n - least(n, m))::INT)
                      / pow(1 + y / m, t)
                      FOR t IN range(n - least(n, m) + 1)]) FOR y IN [ytm, rolled_ytm]] AS a
    FROM valued JOIN later USING (position_id)
    JOIN (SELECT curve_id, yield_pct / 100 AS funding FROM base_curves WHERE tenor = '1Y')
    USING (curve_id)
)
SELECT portfolio_id, curve_id, count(*) AS position_count,
       sum(k * notional * coupon_rate / m) AS coupon_income,
       sum(if(kind = 'swap', notional, price) * k / m * funding) AS funding_cost,
       sum(notional * (a[1] - unit_price)) AS pull_to_par,
       sum(notional * (a[2] - a[1])) AS roll_down,
       coupon_income - funding_cost + pull_to_par + roll_down AS total_return
FROM aged
GROUP BY portfolio_id, curve_id
