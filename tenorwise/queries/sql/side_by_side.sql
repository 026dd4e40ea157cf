-- The yields of the statement that stands in for long_yields, with one column per tenor.
SELECT curve_id, obs_date,
       max(yield_pct) FILTER (tenor = '1M') AS y_1m,
       max(yield_pct) FILTER (tenor = '3M') AS y_3m,
       max(yield_pct) FILTER (tenor = '6M') AS y_6m,
       max(yield_pct) FILTER (tenor = '1Y') AS y_1y,
       max(yield_pct) FILTER (tenor = '2Y') AS y_2y,
       max(yield_pct) FILTER (tenor = '5Y') AS y_5y,
       max(yield_pct) FILTER (tenor = '10Y') AS y_10y,
       max(yield_pct) FILTER (tenor = '20Y') AS y_20y,
       max(yield_pct) FILTER (tenor = '30Y') AS y_30y,
       count(yield_pct)::INT AS quoted_count
FROM long_yields
GROUP BY ALL
