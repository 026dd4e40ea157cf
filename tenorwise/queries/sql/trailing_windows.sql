-- The last 250 changes at each month end, as curves whose ids start with that date.
-- uses: plain_changes
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY curve_id ORDER BY obs_date) AS step FROM plain_changes
), month_ends AS (
    SELECT curve_id, max(obs_date) AS as_of_date, max(step) AS last_step
    FROM numbered GROUP BY curve_id, date_trunc('month', obs_date) HAVING last_step >= 60
)
SELECT as_of_date || curve_id AS curve_id, obs_date, tenor, change_pct
FROM numbered JOIN month_ends USING (curve_id)
WHERE step BETWEEN last_step - 249 AND last_step
