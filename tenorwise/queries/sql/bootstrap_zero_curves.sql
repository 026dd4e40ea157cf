-- uses: clean_yield_curves, tenor_spans
WITH RECURSIVE coupons AS (
    SELECT curve_id, obs_date, step,
           sum(yield_pct * (1 + (step / 2 - knot) * slope)) / 200 AS coupon
    FROM range(1, 61) AS steps(step)
    JOIN tenor_spans ON step / 2 >= from_years AND step / 2 < to_years
    JOIN clean_yield_curves USING (tenor)
    GROUP BY ALL
), factors AS (
    SELECT curve_id, obs_date, step, 1 / (1 + coupon) AS factor, factor AS total
    FROM coupons WHERE step = 1
    UNION ALL
    SELECT c.curve_id, c.obs_date, c.step, (1 - total * coupon) / (1 + coupon),
           total + (1 - total * coupon) / (1 + coupon)
    FROM factors AS f
    JOIN coupons AS c ON c.curve_id = f.curve_id AND c.obs_date = f.obs_date AND c.step = f.step + 1
)
SELECT curve_id, obs_date, tenor, factor AS discount_factor,
       CASE WHEN factor > 1e-6 THEN 2 * (pow(factor, -1 / step) - 1) END AS zero_rate
FROM factors JOIN tenors ON step = 2 * tenor_years
