-- uses: valued
WITH placed AS (
    SELECT * REPLACE (coalesce(desk, '(none)') AS desk),
           CASE WHEN maturity_years <= 2 THEN '0-2' WHEN maturity_years <= 5 THEN '2-5'
                WHEN maturity_years <= 10 THEN '5-10' WHEN maturity_years <= 30 THEN '10-30'
                ELSE '30+' END AS maturity_band
    FROM valued LEFT JOIN portfolios USING (portfolio_id)
)
SELECT desk, kind, maturity_band, count(*) AS position_count,
       count(DISTINCT portfolio_id) AS portfolio_count, sum(notional) AS net_notional,
       sum(price) AS price, sum(dv01) AS dv01
FROM placed
GROUP BY CUBE (desk, kind, maturity_band)
HAVING position_count > 0
