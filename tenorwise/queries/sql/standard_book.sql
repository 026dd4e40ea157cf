-- The four standard instruments on every curve.
SELECT unnest([1, 2, 3, 4]) AS position_id, 1 AS portfolio_id, curve_id,
       unnest(['2Y Treasury Note', '10Y Treasury Note', '30Y Treasury Bond',
               '5Y Receive-Fixed Swap']) AS instrument,
       unnest(['bond', 'bond', 'bond', 'swap']) AS kind,
       unnest([2, 10, 30, 5])::DOUBLE AS maturity_years,
       1e6 AS notional, NULL::DOUBLE AS coupon_rate, 2 AS payments_per_year
FROM (SELECT DISTINCT curve_id FROM series_manifest)
