-- uses: score_with_saved_model
SELECT curve_id, obs_date, pc, score, sigmas,
       score NOT BETWEEN hist_min - 1e-6 AND hist_max + 1e-6 AS beyond_extreme
FROM score_with_saved_model JOIN shock_summary USING (curve_id, pc)
WHERE abs(sigmas) > 2
