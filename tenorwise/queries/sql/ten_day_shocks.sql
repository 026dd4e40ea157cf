-- uses: shock_summary
WITH runs AS (
    SELECT curve_id, pc, sum(score) OVER last_ten AS total
    FROM factor_scores
    WINDOW last_ten AS (PARTITION BY curve_id, pc ORDER BY obs_date ROWS 9 PRECEDING)
    QUALIFY count(*) OVER last_ten = 10
)
SELECT curve_id, pc, count(*) AS run_count, stddev_samp(total) AS std_dev,
       quantile_cont(total, 0.01) AS p01, quantile_cont(total, 0.99) AS p99,
       min(total) AS hist_min, max(total) AS hist_max,
       stddev_samp(total) / sigma_1 / sqrt(10) AS scaling_ratio
FROM runs JOIN shock_summary USING (curve_id, pc)
GROUP BY curve_id, pc, sigma_1
HAVING run_count >= 2
