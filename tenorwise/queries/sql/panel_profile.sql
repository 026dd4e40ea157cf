-- uses: clean_yield_curves
WITH cells AS (
    SELECT curve_id, 'raw' AS panel, obs_date, tenor FROM current_quotes
    UNION ALL SELECT curve_id, 'clean', obs_date, tenor FROM clean_yield_curves
    UNION ALL SELECT DISTINCT curve_id, 'clean', NULL, NULL FROM current_quotes
)
SELECT curve_id, panel, count(DISTINCT obs_date) AS date_count,
       count(DISTINCT tenor) AS tenor_count, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM cells
GROUP BY ALL
