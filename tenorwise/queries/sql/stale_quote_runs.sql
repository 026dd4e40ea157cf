-- uses: current_quotes
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY curve_id, tenor ORDER BY obs_date DESC) AS from_end,
           row_number() OVER (PARTITION BY curve_id, tenor, yield_pct ORDER BY obs_date) AS repeat
    FROM current_quotes WHERE status = 'quoted'
)
SELECT curve_id, tenor, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) AS quote_count, yield_pct, min(from_end) = 1 AS ongoing
FROM numbered
GROUP BY curve_id, tenor, yield_pct, from_end + repeat
HAVING quote_count >= 5
