-- The accepted positions, valued cash flow by cash flow.
-- uses: position_weights
WITH yields AS (
    SELECT position_id, curve_id, sum(weight * yield_pct) / 100 AS ytm
    FROM position_weights JOIN base_curves USING (curve_id, tenor) GROUP BY ALL
), terms AS (
    SELECT * REPLACE (coalesce(coupon_rate, ytm) AS coupon_rate),
           coalesce(payments_per_year, 2) AS m, floor(maturity_years * m)::INT AS n
    FROM checked_positions JOIN yields USING (position_id, curve_id)
), priced AS (
    SELECT *,
           [list_sum([(if(t > 0, coupon_rate / m, 0) + (t = n)::INT) / pow(1 + y / m, t)
                      FOR t IN range(n + 1)]) FOR y IN [ytm - 1e-4, ytm, ytm + 1e-4]] AS p,
           list_sum([t / m * (coupon_rate / m + (t = n)::INT) / pow(1 + ytm / m, t + 1)
                     FOR t IN range(n + 1)]) AS fall
    FROM terms
)
SELECT * EXCLUDE (p, fall), p[2] AS unit_price, notional * (p[2] - (kind = 'swap')::INT) AS price,
       abs(notional * (p[3] - p[2])) AS dv01, fall / p[2] AS modified_duration,
       (p[1] + p[3] - 2 * p[2]) / p[2] / 1e-8 AS convexity
FROM priced
