-- uses: clean_yield_curves, tenor_spans
SELECT curve_id, obs_date, maturity_months,
       sum(yield_pct * (1 + (maturity_months / 12 - knot) * slope)) / 100 AS ytm
FROM (SELECT unnest([0, 9, 36, 84, 180, 300, 480]) AS maturity_months)
JOIN tenor_spans ON maturity_months / 12 >= from_years AND maturity_months / 12 < to_years
JOIN clean_yield_curves USING (tenor)
GROUP BY ALL
