-- uses: clean_yield_curves as long_yields, side_by_side
WITH numbered AS (
    SELECT *, y_10y < y_2y AS inverted,
           row_number() OVER (PARTITION BY curve_id ORDER BY obs_date DESC) AS from_end
    FROM side_by_side
), spells AS (
    SELECT *, from_end + row_number() OVER (PARTITION BY curve_id ORDER BY obs_date) AS spell
    FROM numbered WHERE inverted
)
SELECT curve_id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS date_count,
       min(100 * (y_10y - y_2y)) AS deepest_bps, avg(100 * (y_10y - y_2y)) AS mean_bps,
       min(from_end) = 1 AS ongoing
FROM spells
GROUP BY curve_id, spell
