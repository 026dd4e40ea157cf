-- Per tenor, the maturities whose yield it enters, with the weight 1 + (years - knot) * slope.
WITH knots AS (
    SELECT tenor, tenor_years AS knot,
           lag(tenor_years, 1, '-infinity') OVER (ORDER BY tenor_ord) AS shorter,
           lead(tenor_years, 1, 'infinity') OVER (ORDER BY tenor_ord) AS longer
    FROM tenors
)
SELECT tenor, knot, shorter AS from_years, knot AS to_years, 1 / (knot - shorter) AS slope
FROM knots
UNION ALL
SELECT tenor, knot, knot, longer, 1 / (knot - longer) FROM knots
