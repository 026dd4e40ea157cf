-- uses: clean_yield_curves as long_yields, side_by_side
SELECT curve_id, side,
       row_number() OVER (
           PARTITION BY curve_id, side
           ORDER BY epoch(obs_date) * if(side = 'head', 1, -1))::INT AS place,
       * EXCLUDE (curve_id, side, quoted_count)
FROM (SELECT *, unnest(['head', 'tail']) AS side FROM side_by_side)
QUALIFY place <= 3
