-- uses: factor_scores
WITH pairs AS (
    SELECT a.curve_id, b.curve_id AS other_curve_id, count(*) AS common_dates,
           corr(a.score, b.score) AS correlation
    FROM factor_scores AS a JOIN factor_scores AS b USING (obs_date, pc)
    WHERE pc = 1 AND a.curve_id <> b.curve_id
    GROUP BY ALL
    HAVING common_dates >= 60 AND least(stddev_pop(a.score), stddev_pop(b.score)) > 1e-6
)
SELECT curve_id,
       row_number() OVER (PARTITION BY curve_id
                          ORDER BY correlation DESC, other_curve_id)::INT AS place,
       other_curve_id, common_dates, correlation
FROM pairs
QUALIFY place <= 5
