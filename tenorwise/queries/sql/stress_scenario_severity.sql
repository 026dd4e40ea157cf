-- uses: stress_moves, scaler, fit_curve_factors, shock_summary
WITH scores AS (
    SELECT curve_id, move, pc, sum(shift_bps / 100 / scale * loading) AS score,
           sum(pow(shift_bps / 100 / scale, 2)) AS squared_size
    FROM stress_moves JOIN scaler USING (curve_id, tenor)
    JOIN fit_curve_factors USING (curve_id, tenor)
    GROUP BY ALL
), shifts AS (
    SELECT curve_id, move, list(shift_bps ORDER BY tenor) AS s FROM stress_moves GROUP BY ALL
), dates AS (
    SELECT curve_id, move, obs_date,
           100 * list_inner_product(y, s) / nullif(list_inner_product(s, s), 0) AS level
    FROM (SELECT curve_id, obs_date, list(yield_pct ORDER BY tenor) AS y
          FROM clean_yield_curves GROUP BY ALL)
    JOIN shifts USING (curve_id)
), pairs AS (
    SELECT a.curve_id, a.move, max(b.level - a.level) AS max_reach,
           min(b.obs_date - a.obs_date) FILTER (b.level - a.level >= 1 - 1e-9) AS fastest_days
    FROM dates AS a
    JOIN dates AS b ON a.curve_id = b.curve_id AND a.move = b.move AND a.obs_date < b.obs_date
    GROUP BY ALL
)
SELECT curve_id, move AS scenario,
       sum(score / std_dev) FILTER (pc = 1) AS level_sigmas,
       sum(score / std_dev) FILTER (pc = 2) AS slope_sigmas,
       sum(score / std_dev) FILTER (pc = 3) AS curvature_sigmas,
       1 - sum(score * score / nullif(squared_size, 0)) AS unexplained_share,
       max_reach, fastest_days::INT AS fastest_days
FROM scores JOIN shock_summary USING (curve_id, pc) JOIN pairs USING (curve_id, move)
GROUP BY ALL
