-- uses: factor_scores
SELECT curve_id, pc, count(*) AS score_count, avg(score) AS mean, stddev_samp(score) AS std_dev,
       std_dev AS sigma_1, 2 * std_dev AS sigma_2,
       quantile_cont(score, 0.01) AS p01, quantile_cont(score, 0.05) AS p05,
       quantile_cont(score, 0.95) AS p95, quantile_cont(score, 0.99) AS p99,
       min(score) AS hist_min, max(score) AS hist_max
FROM factor_scores
GROUP BY curve_id, pc
