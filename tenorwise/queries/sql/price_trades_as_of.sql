-- uses: trade_curves as base_curves, trade_book as book, valued
SELECT trade_id, v.base_date AS curve_date, ytm, 100 * unit_price AS model_price_pct, dv01,
       CASE WHEN isfinite(c.price_pct) AND c.price_pct > 0
            THEN c.price_pct - model_price_pct END AS price_gap
FROM checked_positions AS c LEFT JOIN valued AS v USING (trade_id)
WHERE c.status IN ('accepted', 'no_curve')
