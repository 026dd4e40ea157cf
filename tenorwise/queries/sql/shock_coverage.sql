-- uses: shock_summary
WITH tested AS (
    SELECT curve_id, pc, obs_date,
           unnest(['1-sigma', '2-sigma', '-1-sigma', '-2-sigma']) AS shock_type,
           unnest([score > sigma_1, score > sigma_2, score < -sigma_1, score < -sigma_2]) AS breach
    FROM factor_scores JOIN shock_summary USING (curve_id, pc)
)
SELECT curve_id, pc, shock_type, count(*) AS score_count, count(*) FILTER (breach) AS breach_count,
       breach_count / score_count
           / if(shock_type LIKE '%1%', 0.158655253931457, 0.022750131948179) AS breach_ratio,
       max(obs_date) FILTER (breach) AS last_breach_date
FROM tested
GROUP BY curve_id, pc, shock_type
