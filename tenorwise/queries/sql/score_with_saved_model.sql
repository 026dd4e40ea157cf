-- uses: training_changes as model_input, shock_summary
SELECT curve_id, obs_date, pc, sum(loading * (change_pct - scaler.mean) / scale) AS score,
       score / std_dev AS sigmas
FROM plain_changes JOIN scaler USING (curve_id, tenor)
JOIN fit_curve_factors USING (curve_id, tenor) JOIN shock_summary USING (curve_id, pc)
WHERE obs_date >= DATE '2024-10-01'
GROUP BY curve_id, obs_date, pc, std_dev
