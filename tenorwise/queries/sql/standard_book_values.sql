-- uses: standard_book as book, valued
SELECT curve_id, instrument, kind, base_date, maturity_years, ytm, price, dv01, modified_duration,
       convexity, sum(dv01) OVER (PARTITION BY curve_id) AS book_dv01
FROM valued
