-- uses: factor_residuals
WITH histories AS (
    SELECT curve_id, tenor, max(obs_date) AS as_of_date, list(residual_bps ORDER BY obs_date) AS r
    FROM factor_residuals GROUP BY ALL HAVING count(*) >= 60
), scored AS (
    SELECT curve_id, tenor, as_of_date, runs[-1] AS accumulated_bps, list_avg(runs) AS mean_bps,
           list_stddev_samp(runs) AS std_bps,
           if(std_bps > 1e-6, (accumulated_bps - mean_bps) / std_bps, NULL) AS z_score
    FROM (SELECT *, [list_sum(r[i:i + 19]) FOR i IN range(1, len(r) - 18)] AS runs FROM histories)
)
SELECT scored.*, CASE sign(z_score) WHEN 1 THEN 'cheap' WHEN -1 THEN 'rich' END AS side,
       row_number() OVER (PARTITION BY curve_id ORDER BY abs(z_score) DESC, tenor_ord)::INT
       AS place
FROM scored JOIN tenors USING (tenor)
