-- The mean and scale of each tenor's changes.
-- uses: model_input
SELECT curve_id, tenor, avg(change_pct) AS mean,
       if(stddev_pop(change_pct) < 1e-12, 1, stddev_pop(change_pct)) AS scale
FROM model_input
GROUP BY ALL
